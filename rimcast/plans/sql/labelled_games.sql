SELECT game_id, season, greatest(w_team_id, l_team_id) AS first_team,
    least(w_team_id, l_team_id) AS second_team, (w_team_id >= l_team_id)::INTEGER AS label
FROM tourney_games
