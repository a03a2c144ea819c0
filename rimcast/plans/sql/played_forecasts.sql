-- uses: labelled_games
SELECT DISTINCT game_id, model, setting, first_team, second_team,
    concat_ws('_', season, first_team, second_team) AS id,
    CASE WHEN pred BETWEEN 0 AND 1 THEN pred END AS pred
FROM forecasts
JOIN labelled_games USING (game_id)
