-- uses: labelled_games, team_profiles
SELECT game_id, m.season, first_team, second_team,
    a.team_name AS first_team_name, a.conf_abbrev AS first_conf_abbrev,
    a.power_conf AS first_power_conf, b.team_name AS second_team_name,
    b.conf_abbrev AS second_conf_abbrev, b.power_conf AS second_power_conf,
    a.conf_wins - b.conf_wins AS diff_conf_wins
FROM labelled_games m
LEFT JOIN team_profiles a ON a.season = m.season AND a.team_id = m.first_team
LEFT JOIN team_profiles b ON b.season = m.season AND b.team_id = m.second_team
