-- uses: team_season_stats
SELECT season, team_id, games, wins, losses, means[15] AS score_margin_mean,
    fg_pct, fg3_pct, ft_pct, net_takeaways
FROM team_season_stats
