-- uses: numeric_matrix
SELECT a.feature AS predictor_a, b.feature AS predictor_b, count(*) AS row_count,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM numeric_matrix a
JOIN numeric_matrix b USING (game_id)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
