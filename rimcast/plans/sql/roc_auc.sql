-- uses: judged_forecasts
-- The area follows from the sum of the positives' mid-ranks.
WITH ranked AS (
    SELECT model, setting, label,
        rank() OVER (PARTITION BY model, setting ORDER BY pred)
            + (count(*) OVER (PARTITION BY model, setting, pred) - 1) / 2 AS by_pred,
        rank() OVER (PARTITION BY model, setting ORDER BY prediction)
            + (count(*) OVER (PARTITION BY model, setting, prediction) - 1) / 2 AS by_class
    FROM judged_forecasts
)
SELECT model, setting, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
    (sum(by_pred * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc,
    (sum(by_class * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS class_auc
FROM ranked
GROUP BY model, setting
