-- uses: predictor_values
WITH gaps AS (
    SELECT game_id, count(*) - count(value) AS numeric_nulls FROM predictor_values GROUP BY ALL
)
SELECT game_id, m.season,
    (numeric_nulls + (first_conf_abbrev IS NULL)::INTEGER + (second_conf_abbrev IS NULL)::INTEGER)
        ::INTEGER AS null_predictors,
    diff_seed IS NULL AS no_seed,
    a.team_id IS NULL OR b.team_id IS NULL AS no_profile,
    a.team_id IS NOT NULL AND a.conf_abbrev IS NULL
        OR b.team_id IS NOT NULL AND b.conf_abbrev IS NULL AS no_conference,
    a.team_id IS NOT NULL AND list_count(a.means || [a.fg_pct, a.fg3_pct, a.ft_pct]) < 32
        OR b.team_id IS NOT NULL AND list_count(b.means || [b.fg_pct, b.fg3_pct, b.ft_pct]) < 32
        AS no_stats
FROM training_features m
JOIN gaps USING (game_id)
LEFT JOIN team_profiles a ON a.season = m.season AND a.team_id = m.first_team
LEFT JOIN team_profiles b ON b.season = m.season AND b.team_id = m.second_team
WHERE null_predictors > 0
