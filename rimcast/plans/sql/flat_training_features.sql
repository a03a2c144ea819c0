-- uses: training_features
SELECT game_id, season, first_team, second_team, first_team_name, first_conf_abbrev,
    first_power_conf, second_team_name, second_conf_abbrev, second_power_conf, diff_conf_wins,
    label, first_seed, second_seed, diff_seed, diff_means[1] AS diff_score_mean,
    diff_means[2] AS diff_fgm_mean, diff_means[3] AS diff_fga_mean, diff_means[4] AS diff_fgm3_mean,
    diff_means[5] AS diff_fga3_mean, diff_means[6] AS diff_ftm_mean, diff_means[7] AS diff_fta_mean,
    diff_means[8] AS diff_oreb_mean, diff_means[9] AS diff_dreb_mean,
    diff_means[10] AS diff_ast_mean, diff_means[11] AS diff_tov_mean,
    diff_means[12] AS diff_stl_mean, diff_means[13] AS diff_blk_mean,
    diff_means[14] AS diff_pf_mean, diff_means[15] AS diff_score_margin_mean,
    diff_means[16] AS diff_fgm_margin_mean, diff_means[17] AS diff_fga_margin_mean,
    diff_means[18] AS diff_fgm3_margin_mean, diff_means[19] AS diff_fga3_margin_mean,
    diff_means[20] AS diff_ftm_margin_mean, diff_means[21] AS diff_fta_margin_mean,
    diff_means[22] AS diff_oreb_margin_mean, diff_means[23] AS diff_dreb_margin_mean,
    diff_means[24] AS diff_ast_margin_mean, diff_means[25] AS diff_tov_margin_mean,
    diff_means[26] AS diff_stl_margin_mean, diff_means[27] AS diff_blk_margin_mean,
    diff_means[28] AS diff_pf_margin_mean, diff_means[29] AS diff_venue_index_mean, diff_wins_mean,
    diff_losses_mean, diff_sums[1] AS diff_score_sum, diff_sums[2] AS diff_fgm_sum,
    diff_sums[3] AS diff_fga_sum, diff_sums[4] AS diff_fgm3_sum, diff_sums[5] AS diff_fga3_sum,
    diff_sums[6] AS diff_ftm_sum, diff_sums[7] AS diff_fta_sum, diff_sums[8] AS diff_oreb_sum,
    diff_sums[9] AS diff_dreb_sum, diff_sums[10] AS diff_ast_sum, diff_sums[11] AS diff_tov_sum,
    diff_sums[12] AS diff_stl_sum, diff_sums[13] AS diff_blk_sum, diff_sums[14] AS diff_pf_sum,
    diff_sums[15] AS diff_score_margin_sum, diff_sums[16] AS diff_fgm_margin_sum,
    diff_sums[17] AS diff_fga_margin_sum, diff_sums[18] AS diff_fgm3_margin_sum,
    diff_sums[19] AS diff_fga3_margin_sum, diff_sums[20] AS diff_ftm_margin_sum,
    diff_sums[21] AS diff_fta_margin_sum, diff_sums[22] AS diff_oreb_margin_sum,
    diff_sums[23] AS diff_dreb_margin_sum, diff_sums[24] AS diff_ast_margin_sum,
    diff_sums[25] AS diff_tov_margin_sum, diff_sums[26] AS diff_stl_margin_sum,
    diff_sums[27] AS diff_blk_margin_sum, diff_sums[28] AS diff_pf_margin_sum,
    diff_sums[29] AS diff_venue_index_sum, diff_wins, diff_losses, diff_games, diff_fg_pct,
    diff_fg3_pct, diff_ft_pct, diff_net_takeaways
FROM training_features
