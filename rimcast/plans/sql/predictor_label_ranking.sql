-- uses: numeric_matrix
SELECT (row_number() OVER (ORDER BY round(abs(corr(value, label)), 9) DESC, feature))::INTEGER
        AS rank,
    feature AS predictor, corr(value, label) AS correlation
FROM numeric_matrix
JOIN model_frame USING (game_id)
GROUP BY feature
HAVING count(DISTINCT value) > 1 AND count(DISTINCT label) > 1
QUALIFY rank <= 40
