-- uses: played_forecasts
SELECT model, setting, id, pred
FROM played_forecasts
