-- uses: team_games
SELECT 'unknown_team' AS problem, season, team_id FROM team_games ANTI JOIN teams USING (team_id)
UNION
SELECT 'no_conference', season, team_id
FROM team_games
ANTI JOIN (SELECT * FROM team_conferences WHERE conf_abbrev IS NOT NULL) USING (season, team_id)
UNION
SELECT 'two_games_one_day', season, team_id
FROM team_games
GROUP BY season, team_id, day_num
HAVING count(DISTINCT game_id) > 1
UNION
SELECT 'two_conferences', season, w_team_id
FROM conf_games
GROUP BY season, w_team_id
HAVING count(DISTINCT conf_abbrev) > 1
UNION
SELECT 'entry_without_games', season, team_id
FROM tourney_entries
ANTI JOIN team_games USING (season, team_id)
UNION
SELECT 'played_without_entry', season, team_id
FROM (SELECT season, unnest([w_team_id, l_team_id]) AS team_id FROM tourney_games)
ANTI JOIN tourney_entries USING (season, team_id)
