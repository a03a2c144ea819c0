-- uses: ingest_result_files
SELECT season, count(*) AS games, count(DISTINCT file_name) AS files,
    (coalesce(sum(w_score), 0) + coalesce(sum(l_score), 0))::BIGINT AS points,
    max(day_num) AS last_day
FROM ingest_result_files
JOIN result_lines USING (line_id)
GROUP BY season
