WITH dated AS (
    SELECT g.*, try_strptime(day_zero, '%m/%d/%Y')::DATE + day_num AS game_date
    FROM regular_games g
    LEFT JOIN seasons s ON s.season = g.season
)
SELECT season, day_num, game_date, count(*) AS reports,
    count(*) FILTER (winner_loc = 'H') AS home_wins,
    (coalesce(sum(w_score), 0) + coalesce(sum(l_score), 0))::BIGINT AS points,
    count(*) FILTER (reported_at::DATE - game_date >= 2) AS late_reports
FROM dated
GROUP BY season, day_num, game_date
