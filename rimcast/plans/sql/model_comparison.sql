-- uses: tuning_results
WITH best_folds AS (
    SELECT model, setting, unnest(['accuracy', 'kappa']) AS metric,
        unnest([accuracy, kappa]) AS value
    FROM resample_metrics
    JOIN tuning_results USING (model, setting)
    WHERE best
), standings AS (
    SELECT model, (row_number() OVER (ORDER BY round(median(value), 9) DESC, model))::INTEGER AS rank
    FROM best_folds
    WHERE metric = 'accuracy'
    GROUP BY model
)
SELECT model, metric, setting,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value, count(*) - count(value) AS missing, rank, rank <= 2 AS kept
FROM best_folds
JOIN standings USING (model)
GROUP BY model, metric, setting, rank
