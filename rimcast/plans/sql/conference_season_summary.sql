-- uses: team_season_stats, memberships, seed_numbers
SELECT season, conf_abbrev, description, count(*) AS team_count, count(league_id) AS entrants,
    sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses,
    sum(sums[2]) / nullif(sum(sums[3]), 0) AS fg_pct,
    sum(sums[4]) / nullif(sum(sums[5]), 0) AS fg3_pct,
    sum(sums[6]) / nullif(sum(sums[7]), 0) AS ft_pct
FROM team_season_stats
JOIN memberships USING (season, team_id)
LEFT JOIN seed_numbers USING (season, team_id)
LEFT JOIN conferences USING (conf_abbrev)
WHERE conf_abbrev IS NOT NULL
GROUP BY ALL
