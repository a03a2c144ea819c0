-- uses: judged_forecasts
SELECT DISTINCT model, setting, pred AS threshold,
    (sum(label) OVER at_or_above)::BIGINT AS true_positives,
    (sum(1 - label) OVER at_or_above)::BIGINT AS false_positives,
    true_positives / nullif(sum(label) OVER whole, 0) AS tpr,
    false_positives / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM judged_forecasts
WINDOW whole AS (PARTITION BY model, setting),
    at_or_above AS (PARTITION BY model, setting ORDER BY pred DESC)
