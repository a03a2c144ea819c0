-- uses: resample_metrics
SELECT model, setting, count(*) AS folds,
    avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_sd,
    avg(kappa) AS kappa_mean, stddev_samp(kappa) AS kappa_sd,
    row_number() OVER (PARTITION BY model ORDER BY round(avg(accuracy), 9) DESC, setting) = 1
        AS best
FROM resample_metrics
GROUP BY model, setting
