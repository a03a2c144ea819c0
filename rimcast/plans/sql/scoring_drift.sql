-- uses: model_frame, candidate_features, measure_names
WITH sides AS (
    SELECT true AS trains, COLUMNS('^diff_') FROM model_frame
    UNION ALL BY NAME
    SELECT false AS trains, COLUMNS('^diff_') FROM candidate_features WHERE stage = 2
), named AS (
    SELECT unnest(range(1, 68))::INT AS position,
        unnest(
            ['diff_' || measure || '_mean' FOR measure IN measures]
            || ['diff_wins_mean', 'diff_losses_mean']
            || ['diff_' || measure || '_sum' FOR measure IN measures]
            || ['diff_wins', 'diff_losses', 'diff_games', 'diff_fg_pct', 'diff_fg3_pct',
                'diff_ft_pct', 'diff_net_takeaways']
        ) AS predictor
    FROM measure_names
), cells AS (
    SELECT trains, unnest(range(1, 68)) AS position,
        unnest(
            diff_means || [diff_wins_mean, diff_losses_mean] || diff_sums::DOUBLE[]
            || [diff_wins, diff_losses, diff_games, diff_fg_pct, diff_fg3_pct, diff_ft_pct,
                diff_net_takeaways]::DOUBLE[]
        ) AS value
    FROM sides
), ranked AS (
    SELECT *,
        count(value) FILTER (trains) OVER so_far
            / nullif(count(value) FILTER (trains) OVER whole, 0)
        - count(value) FILTER (NOT trains) OVER so_far
            / nullif(count(value) FILTER (NOT trains) OVER whole, 0) AS gap,
        round(value, 9) NOT BETWEEN min(round(value, 9)) FILTER (trains) OVER whole
            AND max(round(value, 9)) FILTER (trains) OVER whole AS outside
    FROM cells
    WINDOW whole AS (PARTITION BY position),
        so_far AS (PARTITION BY position ORDER BY round(value, 9))
)
SELECT predictor, position,
    count(value) FILTER (trains) AS train_count,
    count(value) FILTER (NOT trains) AS score_count,
    count(*) FILTER (NOT trains AND value IS NULL) AS score_missing,
    avg(value) FILTER (trains) AS train_mean,
    avg(value) FILTER (NOT trains) AS score_mean,
    CASE WHEN count(gap) > 0 THEN count(*) FILTER (outside) END AS out_of_range,
    max(abs(gap)) AS distance
FROM named LEFT JOIN ranked USING (position)
GROUP BY predictor, position
