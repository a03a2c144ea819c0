SELECT DISTINCT season, team_id, conf_abbrev
FROM team_conferences
