-- uses: tuning_results
SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY round(kappa_mean, 9) DESC NULLS LAST, setting))
        ::INTEGER AS rank,
    setting, kappa_mean, accuracy_mean
FROM tuning_results
QUALIFY rank <= 6
