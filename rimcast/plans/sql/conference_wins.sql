SELECT season, w_team_id AS team_id, count(*) AS conf_wins
FROM conf_games
GROUP BY ALL
