-- uses: team_games
SELECT season, team_id,
    CASE
        WHEN winner_loc = 'N' THEN 'neutral'
        WHEN winner_loc = 'H' AND g.wins = 1 OR winner_loc = 'A' AND g.wins = 0 THEN 'home'
        WHEN winner_loc IN ('H', 'A') THEN 'away'
        ELSE 'unknown'
    END AS venue,
    sum(g.wins)::BIGINT AS wins, sum(g.losses)::BIGINT AS losses,
    coalesce(sum(score_margin), 0)::BIGINT AS score_margin_sum,
    coalesce(sum(venue_index), 0)::BIGINT AS venue_index_sum
FROM team_games g
GROUP BY ALL
