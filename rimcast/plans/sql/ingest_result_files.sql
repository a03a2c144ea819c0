-- uses: line_statuses
SELECT line_id,
    TRY_CAST(fields[1] AS INTEGER) AS season, TRY_CAST(fields[2] AS INTEGER) AS day_num,
    TRY_CAST(fields[3] AS BIGINT) AS w_team_id, TRY_CAST(fields[4] AS INTEGER) AS w_score,
    TRY_CAST(fields[5] AS BIGINT) AS l_team_id, TRY_CAST(fields[6] AS INTEGER) AS l_score,
    fields[7] AS winner_loc, TRY_CAST(fields[8] AS INTEGER) AS num_ot,
    TRY_CAST(fields[9] AS INTEGER) AS w_fgm, TRY_CAST(fields[10] AS INTEGER) AS w_fga,
    TRY_CAST(fields[11] AS INTEGER) AS w_fgm3, TRY_CAST(fields[12] AS INTEGER) AS w_fga3,
    TRY_CAST(fields[13] AS INTEGER) AS w_ftm, TRY_CAST(fields[14] AS INTEGER) AS w_fta,
    TRY_CAST(fields[15] AS INTEGER) AS w_oreb, TRY_CAST(fields[16] AS INTEGER) AS w_dreb,
    TRY_CAST(fields[17] AS INTEGER) AS w_ast, TRY_CAST(fields[18] AS INTEGER) AS w_tov,
    TRY_CAST(fields[19] AS INTEGER) AS w_stl, TRY_CAST(fields[20] AS INTEGER) AS w_blk,
    TRY_CAST(fields[21] AS INTEGER) AS w_pf, TRY_CAST(fields[22] AS INTEGER) AS l_fgm,
    TRY_CAST(fields[23] AS INTEGER) AS l_fga, TRY_CAST(fields[24] AS INTEGER) AS l_fgm3,
    TRY_CAST(fields[25] AS INTEGER) AS l_fga3, TRY_CAST(fields[26] AS INTEGER) AS l_ftm,
    TRY_CAST(fields[27] AS INTEGER) AS l_fta, TRY_CAST(fields[28] AS INTEGER) AS l_oreb,
    TRY_CAST(fields[29] AS INTEGER) AS l_dreb, TRY_CAST(fields[30] AS INTEGER) AS l_ast,
    TRY_CAST(fields[31] AS INTEGER) AS l_tov, TRY_CAST(fields[32] AS INTEGER) AS l_stl,
    TRY_CAST(fields[33] AS INTEGER) AS l_blk, TRY_CAST(fields[34] AS INTEGER) AS l_pf
FROM line_statuses
WHERE status = 'accepted'
