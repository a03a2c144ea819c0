WITH sides AS (
    SELECT w_team_id AS team_id, 1 AS won,
        w_fgm AS fgm, w_fga AS fga, w_fgm3 AS fgm3, w_fga3 AS fga3,
        w_fgm::BIGINT - l_fgm AS fgm_margin, w_fga::BIGINT - l_fga AS fga_margin,
        w_fgm3::BIGINT - l_fgm3 AS fgm3_margin, w_fga3::BIGINT - l_fga3 AS fga3_margin
    FROM tourney_games
    UNION ALL
    SELECT l_team_id AS team_id, 0 AS won,
        l_fgm AS fgm, l_fga AS fga, l_fgm3 AS fgm3, l_fga3 AS fga3,
        l_fgm::BIGINT - w_fgm AS fgm_margin, l_fga::BIGINT - w_fga AS fga_margin,
        l_fgm3::BIGINT - w_fgm3 AS fgm3_margin, l_fga3::BIGINT - w_fga3 AS fga3_margin
    FROM tourney_games
)
SELECT team_id, count(*) AS games, sum(won)::BIGINT AS wins,
    round_even(sum(fgm) * 10000 / count(fgm), 0) / 10000
        AS tourney_fgm_mean,
    coalesce(sum(fgm), 0)::BIGINT AS tourney_fgm_sum,
    round_even(sum(fga) * 10000 / count(fga), 0) / 10000
        AS tourney_fga_mean,
    coalesce(sum(fga), 0)::BIGINT AS tourney_fga_sum,
    round_even(sum(fgm3) * 10000 / count(fgm3), 0) / 10000
        AS tourney_fgm3_mean,
    coalesce(sum(fgm3), 0)::BIGINT AS tourney_fgm3_sum,
    round_even(sum(fga3) * 10000 / count(fga3), 0) / 10000
        AS tourney_fga3_mean,
    coalesce(sum(fga3), 0)::BIGINT AS tourney_fga3_sum,
    round_even(sum(fgm_margin) * 10000 / count(fgm_margin), 0) / 10000
        AS tourney_fgm_margin_mean,
    coalesce(sum(fgm_margin), 0)::BIGINT AS tourney_fgm_margin_sum,
    round_even(sum(fga_margin) * 10000 / count(fga_margin), 0) / 10000
        AS tourney_fga_margin_mean,
    coalesce(sum(fga_margin), 0)::BIGINT AS tourney_fga_margin_sum,
    round_even(sum(fgm3_margin) * 10000 / count(fgm3_margin), 0) / 10000
        AS tourney_fgm3_margin_mean,
    coalesce(sum(fgm3_margin), 0)::BIGINT AS tourney_fgm3_margin_sum,
    round_even(sum(fga3_margin) * 10000 / count(fga3_margin), 0) / 10000
        AS tourney_fga3_margin_mean,
    coalesce(sum(fga3_margin), 0)::BIGINT AS tourney_fga3_margin_sum
FROM sides
GROUP BY team_id
