-- uses: labelled_games
SELECT DISTINCT f.*, season, label, (pred > 0.5)::INTEGER AS prediction
FROM forecasts f
JOIN labelled_games USING (game_id)
WHERE pred BETWEEN 0 AND 1
