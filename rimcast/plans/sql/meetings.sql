SELECT season, day_num, w_team_id AS team_id, l_team_id AS opponent_id, 1 AS won,
    w_score::BIGINT - l_score AS margin
FROM regular_games
UNION ALL
SELECT season, day_num, l_team_id, w_team_id, 0, l_score::BIGINT - w_score
FROM regular_games
