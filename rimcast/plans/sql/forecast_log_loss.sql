-- uses: judged_forecasts
SELECT model, setting, season, count(*) AS games,
    avg(-ln(greatest(CASE WHEN label = 1 THEN pred ELSE 1 - pred END, 1e-15))) AS log_loss,
    avg(pow(pred - label, 2)) AS brier
FROM judged_forecasts
GROUP BY ALL
