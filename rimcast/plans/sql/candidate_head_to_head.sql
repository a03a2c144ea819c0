-- uses: parse_matchups, meetings
SELECT id, m.season, first_team, second_team, count(won) AS meetings,
    coalesce(sum(won), 0)::BIGINT AS first_wins, avg(margin) AS first_margin_mean,
    max(day_num) AS last_day
FROM parse_matchups m
LEFT JOIN meetings g
    ON g.season = m.season AND g.team_id = first_team AND g.opponent_id = second_team
WHERE m.season IS NOT NULL AND first_team <> second_team
GROUP BY ALL
