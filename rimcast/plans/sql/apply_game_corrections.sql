-- uses: stream_unique_games
WITH deciding AS (
    SELECT * FROM game_corrections
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT game_id, * EXCLUDE (game_id, issued_at, voided) FROM deciding WHERE NOT voided
UNION ALL BY NAME
SELECT * FROM stream_unique_games ANTI JOIN deciding USING (game_id)
