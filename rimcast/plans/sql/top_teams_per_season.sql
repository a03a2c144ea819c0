-- uses: team_season_stats
SELECT season,
    (row_number() OVER (PARTITION BY season ORDER BY means[15] DESC, team_id))::INTEGER AS rank,
    team_id, team_name, games, wins, means[15] AS score_margin_mean
FROM team_season_stats
LEFT JOIN teams USING (team_id)
WHERE means[15] IS NOT NULL
QUALIFY rank <= 40
