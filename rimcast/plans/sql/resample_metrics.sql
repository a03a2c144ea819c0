-- uses: judged_forecasts
WITH shares AS (
    SELECT model, setting, fold, count(*) AS games, avg((prediction = label)::INTEGER) AS accuracy,
        avg(label) * avg(prediction) + avg(1 - label) * avg(1 - prediction) AS chance
    FROM judged_forecasts
    GROUP BY model, setting, fold
)
SELECT * EXCLUDE (chance), (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM shares
