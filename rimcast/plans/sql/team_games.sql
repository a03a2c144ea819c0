SELECT game_id, season, day_num, w_team_id AS team_id, winner_loc,
    w_score AS score, w_fgm AS fgm, w_fga AS fga, w_fgm3 AS fgm3, w_fga3 AS fga3, w_ftm AS ftm,
    w_fta AS fta, w_oreb AS oreb, w_dreb AS dreb, w_ast AS ast, w_tov AS tov, w_stl AS stl,
    w_blk AS blk, w_pf AS pf,
    w_score::BIGINT - l_score AS score_margin, w_fgm::BIGINT - l_fgm AS fgm_margin,
    w_fga::BIGINT - l_fga AS fga_margin, w_fgm3::BIGINT - l_fgm3 AS fgm3_margin,
    w_fga3::BIGINT - l_fga3 AS fga3_margin, w_ftm::BIGINT - l_ftm AS ftm_margin,
    w_fta::BIGINT - l_fta AS fta_margin, w_oreb::BIGINT - l_oreb AS oreb_margin,
    w_dreb::BIGINT - l_dreb AS dreb_margin, w_ast::BIGINT - l_ast AS ast_margin,
    w_tov::BIGINT - l_tov AS tov_margin, w_stl::BIGINT - l_stl AS stl_margin,
    w_blk::BIGINT - l_blk AS blk_margin, w_pf::BIGINT - l_pf AS pf_margin,
    1 AS wins, 0 AS losses,
    CASE winner_loc WHEN 'H' THEN 0 WHEN 'N' THEN 1 WHEN 'A' THEN 2 END AS venue_index,
    1 AS games
FROM regular_games
UNION ALL
SELECT game_id, season, day_num, l_team_id AS team_id, winner_loc,
    l_score AS score, l_fgm AS fgm, l_fga AS fga, l_fgm3 AS fgm3, l_fga3 AS fga3, l_ftm AS ftm,
    l_fta AS fta, l_oreb AS oreb, l_dreb AS dreb, l_ast AS ast, l_tov AS tov, l_stl AS stl,
    l_blk AS blk, l_pf AS pf,
    l_score::BIGINT - w_score AS score_margin, l_fgm::BIGINT - w_fgm AS fgm_margin,
    l_fga::BIGINT - w_fga AS fga_margin, l_fgm3::BIGINT - w_fgm3 AS fgm3_margin,
    l_fga3::BIGINT - w_fga3 AS fga3_margin, l_ftm::BIGINT - w_ftm AS ftm_margin,
    l_fta::BIGINT - w_fta AS fta_margin, l_oreb::BIGINT - w_oreb AS oreb_margin,
    l_dreb::BIGINT - w_dreb AS dreb_margin, l_ast::BIGINT - w_ast AS ast_margin,
    l_tov::BIGINT - w_tov AS tov_margin, l_stl::BIGINT - w_stl AS stl_margin,
    l_blk::BIGINT - w_blk AS blk_margin, l_pf::BIGINT - w_pf AS pf_margin,
    0 AS wins, 1 AS losses,
    CASE winner_loc WHEN 'H' THEN -2 WHEN 'N' THEN -1 WHEN 'A' THEN 0 END AS venue_index,
    1 AS games
FROM regular_games
