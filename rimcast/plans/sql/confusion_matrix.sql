-- uses: judged_forecasts
WITH cells AS (
    SELECT model, setting, unnest([0, 0, 1, 1]) AS prediction, unnest([0, 1, 0, 1]) AS label
    FROM (SELECT DISTINCT model, setting FROM judged_forecasts)
)
SELECT model, setting, prediction, label, count(game_id) AS games
FROM cells
LEFT JOIN judged_forecasts USING (model, setting, prediction, label)
GROUP BY ALL
