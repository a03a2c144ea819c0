-- uses: seed_numbers
SELECT concat_ws('_', season, a.team_id, b.team_id) AS id, season, league_id,
    a.team_id AS first_team, b.team_id AS second_team
FROM seed_numbers a
JOIN seed_numbers b USING (season, league_id)
WHERE a.team_id < b.team_id
