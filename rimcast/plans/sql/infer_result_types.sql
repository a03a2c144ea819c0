-- uses: line_fields
WITH cells AS (
    SELECT file_name, unnest(range(1, 35))::INTEGER AS position, unnest(fields) AS field
    FROM line_fields
    WHERE line_no <> 1 AND len(fields) = 34
)
SELECT file_name, position,
    CASE
        WHEN count(field) = 0 THEN 'empty'
        WHEN NOT bool_and(regexp_full_match(field, ' *[+-]?[0-9]+([.][0-9]+)? *')) THEN 'string'
        WHEN bool_or(contains(field, '.')) THEN 'double'
        WHEN count(TRY_CAST(field AS INTEGER)) = count(field) THEN 'int'
        WHEN count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(field) AS value_count, count(*) - count(field) AS missing_count
FROM cells
GROUP BY file_name, position
