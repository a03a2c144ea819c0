-- uses: meetings
WITH RECURSIVE counted AS (
    SELECT * FROM meetings WHERE margin IS NOT NULL AND team_id <> opponent_id
), ratings AS (
    SELECT 0 AS step, season, team_id, count(*) AS games, avg(margin) AS raw_margin,
        0::DOUBLE AS rating
    FROM counted
    GROUP BY season, team_id
    UNION ALL
    SELECT own.step + 1, own.season, own.team_id, own.games, own.raw_margin,
        own.rating / 2 + avg(g.margin + other.rating) / 2
    FROM ratings own
    JOIN counted g ON g.season = own.season AND g.team_id = own.team_id
    LEFT JOIN ratings other ON other.season = g.season AND other.team_id = g.opponent_id
    WHERE own.step < 20
    GROUP BY own.step, own.season, own.team_id, own.games, own.raw_margin, own.rating
)
SELECT * EXCLUDE (step) FROM ratings WHERE step = 20
