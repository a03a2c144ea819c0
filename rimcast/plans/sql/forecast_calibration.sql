-- uses: judged_forecasts
SELECT model, setting, least(floor(10 * pred), 9)::INTEGER AS band, count(*) AS games,
    avg(pred) AS mean_pred, avg(label) AS win_rate
FROM judged_forecasts
GROUP BY ALL
