-- uses: predictor_values
SELECT label, predictor, count(value) AS value_count, count(*) - count(value) AS missing,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM predictor_values
GROUP BY ALL
