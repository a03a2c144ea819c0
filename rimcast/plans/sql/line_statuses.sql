-- uses: line_fields
SELECT *,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN coalesce(body, '') = '' THEN 'blank'
        WHEN len(fields) <> 34 THEN 'field_count'
        WHEN len([i FOR i IN range(1, 35) IF i <> 7 AND fields[i] IS NOT NULL AND (
            NOT regexp_full_match(fields[i], ' *[+-]?[0-9]+ *')
            OR TRY_CAST(fields[i] AS BIGINT) IS NULL
            OR i NOT IN (3, 5) AND TRY_CAST(fields[i] AS INTEGER) IS NULL
        )]) > 0 THEN 'bad_number'
        WHEN list_count([fields[1], fields[2], fields[3], fields[5]]) < 4 THEN 'missing_key'
        ELSE 'accepted'
    END AS status
FROM line_fields
