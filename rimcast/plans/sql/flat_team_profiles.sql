-- uses: team_profiles
SELECT season, team_id, team_name, conf_abbrev, power_conf, means[1] AS score_mean,
    means[2] AS fgm_mean, means[3] AS fga_mean, means[4] AS fgm3_mean, means[5] AS fga3_mean,
    means[6] AS ftm_mean, means[7] AS fta_mean, means[8] AS oreb_mean, means[9] AS dreb_mean,
    means[10] AS ast_mean, means[11] AS tov_mean, means[12] AS stl_mean, means[13] AS blk_mean,
    means[14] AS pf_mean, means[15] AS score_margin_mean, means[16] AS fgm_margin_mean,
    means[17] AS fga_margin_mean, means[18] AS fgm3_margin_mean, means[19] AS fga3_margin_mean,
    means[20] AS ftm_margin_mean, means[21] AS fta_margin_mean, means[22] AS oreb_margin_mean,
    means[23] AS dreb_margin_mean, means[24] AS ast_margin_mean, means[25] AS tov_margin_mean,
    means[26] AS stl_margin_mean, means[27] AS blk_margin_mean, means[28] AS pf_margin_mean,
    means[29] AS venue_index_mean, wins_mean, losses_mean, sums[1] AS score_sum, sums[2] AS fgm_sum,
    sums[3] AS fga_sum, sums[4] AS fgm3_sum, sums[5] AS fga3_sum, sums[6] AS ftm_sum,
    sums[7] AS fta_sum, sums[8] AS oreb_sum, sums[9] AS dreb_sum, sums[10] AS ast_sum,
    sums[11] AS tov_sum, sums[12] AS stl_sum, sums[13] AS blk_sum, sums[14] AS pf_sum,
    sums[15] AS score_margin_sum, sums[16] AS fgm_margin_sum, sums[17] AS fga_margin_sum,
    sums[18] AS fgm3_margin_sum, sums[19] AS fga3_margin_sum, sums[20] AS ftm_margin_sum,
    sums[21] AS fta_margin_sum, sums[22] AS oreb_margin_sum, sums[23] AS dreb_margin_sum,
    sums[24] AS ast_margin_sum, sums[25] AS tov_margin_sum, sums[26] AS stl_margin_sum,
    sums[27] AS blk_margin_sum, sums[28] AS pf_margin_sum, sums[29] AS venue_index_sum, wins,
    losses, games, fg_pct, fg3_pct, ft_pct, net_takeaways, conf_wins
FROM team_profiles
