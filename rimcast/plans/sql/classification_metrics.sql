-- uses: judged_forecasts
WITH shares AS (
    SELECT model, setting, count(*) AS games, avg((prediction = label)::INTEGER) AS accuracy,
        avg(label) * avg(prediction) + avg(1 - label) * avg(1 - prediction) AS chance,
        greatest(avg(label), avg(1 - label)) AS no_information_rate,
        avg(1 - prediction) FILTER (label = 0) AS sensitivity,
        avg(prediction) FILTER (label = 1) AS specificity,
        avg(1 - label) FILTER (prediction = 0) AS pos_pred_value,
        avg(label) FILTER (prediction = 1) AS neg_pred_value,
        avg(1 - label) AS prevalence,
        avg((1 - label) * (1 - prediction)) AS detection_rate,
        avg(1 - prediction) AS detection_prevalence
    FROM judged_forecasts
    GROUP BY model, setting
)
SELECT model, setting, games, accuracy, (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    * EXCLUDE (model, setting, games, accuracy, chance),
    (sensitivity + specificity) / 2 AS balanced_accuracy
FROM shares
