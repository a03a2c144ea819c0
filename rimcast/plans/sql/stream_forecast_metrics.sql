-- uses: judged_forecasts
SELECT model, setting, count(*) AS received, count(label) AS judged,
    avg((prediction = label)::INTEGER) AS accuracy, avg(pow(pred - label, 2)) AS brier
FROM (SELECT DISTINCT game_id, model, setting FROM forecasts)
LEFT JOIN judged_forecasts USING (game_id, model, setting)
GROUP BY model, setting
