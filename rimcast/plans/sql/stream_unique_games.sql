SELECT DISTINCT * EXCLUDE (snapshot, reported_at)
FROM regular_games
