-- uses: parse_matchups, seed_numbers
SELECT m.*, a.seed AS first_seed, b.seed AS second_seed, a.seed - b.seed AS diff_seed
FROM parse_matchups m
JOIN seed_numbers a ON a.season = m.season AND a.team_id = m.first_team
LEFT JOIN seed_numbers b ON b.season = m.season AND b.team_id = m.second_team
