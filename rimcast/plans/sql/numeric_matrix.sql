-- uses: model_frame
SELECT game_id, predictor AS feature, value,
    CASE WHEN min(value) OVER same = max(value) OVER same THEN 0
        ELSE (value - avg(value) OVER same) / stddev_samp(value) OVER same END AS scaled
FROM predictor_values
WHERE game_id IN (SELECT game_id FROM model_frame)
WINDOW same AS (PARTITION BY predictor)
