-- uses: candidate_seeds, team_profiles
SELECT id, stage, m.season, first_team, second_team,
    a.team_name AS first_team_name, a.conf_abbrev AS first_conf_abbrev,
    a.power_conf AS first_power_conf, b.team_name AS second_team_name,
    b.conf_abbrev AS second_conf_abbrev, b.power_conf AS second_power_conf,
    a.conf_wins - b.conf_wins AS diff_conf_wins,
    first_seed, second_seed, diff_seed,
    [a.means[i] - b.means[i] FOR i IN range(1, 30)] AS diff_means,
    a.wins_mean - b.wins_mean AS diff_wins_mean, a.losses_mean - b.losses_mean AS diff_losses_mean,
    [a.sums[i] - b.sums[i] FOR i IN range(1, 30)] AS diff_sums,
    a.wins - b.wins AS diff_wins, a.losses - b.losses AS diff_losses,
    a.games - b.games AS diff_games, a.fg_pct - b.fg_pct AS diff_fg_pct,
    a.fg3_pct - b.fg3_pct AS diff_fg3_pct, a.ft_pct - b.ft_pct AS diff_ft_pct,
    a.net_takeaways - b.net_takeaways AS diff_net_takeaways
FROM candidate_seeds m
LEFT JOIN team_profiles a ON a.season = m.season AND a.team_id = m.first_team
LEFT JOIN team_profiles b ON b.season = m.season AND b.team_id = m.second_team
