-- uses: apply_game_corrections
WITH sides AS (
    SELECT season, unnest([w_team_id, l_team_id]) AS team_id, unnest([1, -1]) AS direction,
        w_score::BIGINT - l_score AS margin
    FROM apply_game_corrections
)
SELECT season, team_id, count(*) FILTER (direction = 1) AS wins,
    count(*) FILTER (direction = -1) AS losses,
    coalesce(sum(direction * margin), 0)::BIGINT AS score_margin_sum
FROM sides
GROUP BY season, team_id
