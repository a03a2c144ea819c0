-- uses: training_features, measure_names
SELECT game_id, label,
    unnest(
        ['diff_' || measure || '_mean' FOR measure IN measures]
        || ['diff_' || measure || '_sum' FOR measure IN measures]
        || ['first_power_conf', 'second_power_conf', 'diff_conf_wins', 'first_seed', 'second_seed',
            'diff_seed', 'diff_wins_mean', 'diff_losses_mean', 'diff_wins', 'diff_losses',
            'diff_games', 'diff_fg_pct', 'diff_fg3_pct', 'diff_ft_pct', 'diff_net_takeaways']
    ) AS predictor,
    unnest(
        diff_means
        || diff_sums::DOUBLE[]
        || [first_power_conf, second_power_conf, diff_conf_wins, first_seed, second_seed, diff_seed,
            diff_wins_mean, diff_losses_mean, diff_wins, diff_losses, diff_games, diff_fg_pct,
            diff_fg3_pct, diff_ft_pct, diff_net_takeaways]::DOUBLE[]
    ) AS value
FROM (SELECT *, (SELECT measures FROM measure_names) AS measures FROM training_features)
