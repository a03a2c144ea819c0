WITH games AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS copies,
        [w_score, w_fgm, w_fga, w_fgm3, w_fga3, w_ftm, w_fta, w_oreb, w_dreb, w_ast, w_tov, w_stl,
         w_blk, w_pf, l_score, l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_oreb, l_dreb, l_ast,
         l_tov, l_stl, l_blk, l_pf] AS stats
    FROM regular_games
), checks AS (
    SELECT game_id, season, copies > 1 AS repeated, w_team_id = l_team_id AS self_game,
        w_score <= l_score AS no_lead,
        coalesce(winner_loc, '') NOT IN ('H', 'N', 'A') AS bad_venue,
        list_count(stats) < 28 AS null_stat, list_min(stats) < 0 AS negative_stat,
        w_fgm > w_fga OR w_fgm3 > w_fga3 OR w_ftm > w_fta
            OR l_fgm > l_fga OR l_fgm3 > l_fga3 OR l_ftm > l_fta AS made_over_tried,
        w_score <> 2 * w_fgm::BIGINT + w_fgm3 + w_ftm
            OR l_score <> 2 * l_fgm::BIGINT + l_fgm3 + l_ftm AS score_mismatch
    FROM games
)
SELECT DISTINCT game_id, rule, season
FROM checks UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (game_id, season))))
WHERE broken
