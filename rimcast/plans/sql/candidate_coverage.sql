-- uses: parse_matchups, all_matchups
WITH named AS (
    SELECT p.season, p.league_id, p.id, count(c.id) AS ids
    FROM all_matchups p
    LEFT JOIN parse_matchups c ON c.season = p.season
        AND least(c.first_team, c.second_team) = p.first_team
        AND greatest(c.first_team, c.second_team) = p.second_team
    GROUP BY ALL
), tournaments AS (
    SELECT season, league_id, count(*) AS entrants FROM seed_numbers GROUP BY ALL
)
SELECT season, league_id, entrants, count(id) AS possible_pairs,
    count(*) FILTER (ids > 0) AS covered_pairs, count(*) FILTER (ids = 0) AS missing_pairs,
    count(*) FILTER (ids > 1) AS doubled_pairs
FROM tournaments
LEFT JOIN named USING (season, league_id)
GROUP BY ALL
