-- uses: tuning_results
WITH contenders AS (
    SELECT j.* FROM judged_forecasts j JOIN tuning_results USING (model, setting) WHERE best
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_games,
    count(*) FILTER (a.prediction = b.prediction) AS agreed,
    count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS only_a_right,
    count(*) FILTER (b.prediction = b.label AND a.prediction <> a.label) AS only_b_right,
    avg(abs(a.pred - b.pred)) AS mean_gap
FROM contenders a
JOIN contenders b ON a.game_id = b.game_id AND a.model < b.model
GROUP BY ALL
