-- uses: meetings, memberships
SELECT g.season, a.conf_abbrev AS conf_a, b.conf_abbrev AS conf_b,
    (a.conf_abbrev IN ('acc', 'big_ten', 'big_twelve', 'pac_ten', 'pac_twelve', 'sec'))::INTEGER
        AS a_power,
    (b.conf_abbrev IN ('acc', 'big_ten', 'big_twelve', 'pac_ten', 'pac_twelve', 'sec'))::INTEGER
        AS b_power,
    count(*) AS games, sum(won)::BIGINT AS a_wins, avg(margin) AS a_margin_mean
FROM meetings g
JOIN memberships a ON a.season = g.season AND a.team_id = g.team_id
JOIN memberships b ON b.season = g.season AND b.team_id = g.opponent_id
WHERE a.conf_abbrev < b.conf_abbrev
GROUP BY ALL
