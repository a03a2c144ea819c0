WITH split AS (
    SELECT DISTINCT id, stage,
        [CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]+ *') THEN piece END
            FOR piece IN string_split(id, '_')] AS pieces
    FROM candidate_matchups
)
SELECT id, stage, TRY_CAST(pieces[1] AS INTEGER) AS season,
    TRY_CAST(pieces[2] AS BIGINT) AS first_team, TRY_CAST(pieces[3] AS BIGINT) AS second_team
FROM split
