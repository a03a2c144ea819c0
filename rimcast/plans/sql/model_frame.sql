-- uses: incomplete_matchups
SELECT game_id, label,
    * EXCLUDE (game_id, label, season, first_team, second_team, first_team_name, second_team_name)
FROM training_features
WHERE game_id NOT IN (SELECT game_id FROM incomplete_matchups)
