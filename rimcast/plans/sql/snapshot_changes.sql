WITH facts AS (
    SELECT season, w_team_id AS team_id, snapshot = 1 AS in_base, 'win' AS kind FROM regular_games
    UNION ALL
    SELECT season, l_team_id, snapshot = 1, 'loss' FROM regular_games
    UNION ALL
    SELECT season, w_team_id, snapshot = 1, 'conf_win' FROM conf_games
    UNION ALL
    SELECT season, team_id, snapshot = 1, 'entry' FROM tourney_entries
)
SELECT season, team_id,
    count(*) FILTER (in_base AND kind IN ('win', 'loss')) AS base_games,
    count(*) FILTER (kind IN ('win', 'loss')) AS newer_games,
    count(*) FILTER (in_base AND kind = 'win') AS base_wins,
    count(*) FILTER (kind = 'win') AS newer_wins,
    count(*) FILTER (in_base AND kind = 'conf_win') AS base_conf_wins,
    count(*) FILTER (kind = 'conf_win') AS newer_conf_wins,
    bool_or(in_base AND kind = 'entry') AS base_entered,
    bool_or(kind = 'entry') AS newer_entered
FROM facts
GROUP BY season, team_id
HAVING NOT bool_and(in_base)
