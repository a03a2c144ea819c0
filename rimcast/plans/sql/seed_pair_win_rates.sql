-- uses: seed_numbers
SELECT least(w.seed, l.seed) AS better_seed, greatest(w.seed, l.seed) AS worse_seed,
    count(*) AS games, count(*) FILTER (w.seed < l.seed) AS better_wins,
    avg((w.seed < l.seed)::INTEGER) AS win_rate,
    avg((w_score::BIGINT - l_score) * sign(l.seed - w.seed)) AS mean_margin
FROM tourney_games g
JOIN seed_numbers w ON w.season = g.season AND w.team_id = g.w_team_id
JOIN seed_numbers l ON l.season = g.season AND l.team_id = g.l_team_id
WHERE w.seed <> l.seed
GROUP BY ALL
