SELECT DISTINCT season, team_id, league_id, bracket_code,
    TRY_CAST(regexp_extract(bracket_code, '[0-9]+') AS INTEGER) AS seed
FROM tourney_entries
