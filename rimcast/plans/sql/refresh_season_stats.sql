-- uses: team_season_stats, snapshot_changes
SELECT season, team_id,
    CASE WHEN base_games = 0 THEN 'inserted' WHEN base_games < newer_games THEN 'updated'
        ELSE 'unchanged' END AS change,
    s.* EXCLUDE (season, team_id)
FROM team_season_stats s
LEFT JOIN snapshot_changes USING (season, team_id)
