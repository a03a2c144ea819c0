WITH loaded AS (
    SELECT 'regular_games' AS table_name, 'newer' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM regular_games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'conf_games' AS table_name, 'newer' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conf_games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tourney_entries' AS table_name, 'newer' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tourney_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'teams' AS table_name, 'base' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team_conferences' AS table_name, 'base' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM team_conferences)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, source, count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    CASE WHEN column_name IN ('winner_loc', 'conf_abbrev', 'bracket_code', 'team_name')
        THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM loaded
GROUP BY table_name, column_name, source
