-- uses: team_season_stats, conference_wins, memberships
SELECT s.season, s.team_id, t.team_name, m.conf_abbrev,
    CASE WHEN m.conf_abbrev IN ('acc', 'big_ten', 'big_twelve', 'pac_ten', 'pac_twelve', 'sec')
        THEN 1 ELSE 0 END AS power_conf,
    s.* EXCLUDE (season, team_id),
    coalesce(w.conf_wins, 0) AS conf_wins
FROM team_season_stats s
LEFT JOIN conference_wins w USING (season, team_id)
LEFT JOIN memberships m USING (season, team_id)
LEFT JOIN teams t USING (team_id)
