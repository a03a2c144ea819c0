-- uses: played_forecasts
SELECT row_number() OVER (ORDER BY a.id, game_id) AS row_num, game_id, a.id,
    one.team_name AS first_team_name, other.team_name AS second_team_name,
    a.pred AS pred_a, b.pred AS pred_b
FROM played_forecasts a
JOIN played_forecasts b USING (game_id)
LEFT JOIN teams one ON one.team_id = a.first_team
LEFT JOIN teams other ON other.team_id = a.second_team
WHERE a.model = 'amber' AND a.setting = 1 AND b.model = 'birch' AND b.setting = 1
