-- uses: team_games
WITH totals AS (
    SELECT season, team_id, sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses,
        count(*) AS games,
        [coalesce(sum(score), 0), coalesce(sum(fgm), 0), coalesce(sum(fga), 0),
         coalesce(sum(fgm3), 0), coalesce(sum(fga3), 0), coalesce(sum(ftm), 0),
         coalesce(sum(fta), 0), coalesce(sum(oreb), 0), coalesce(sum(dreb), 0),
         coalesce(sum(ast), 0), coalesce(sum(tov), 0), coalesce(sum(stl), 0), coalesce(sum(blk), 0),
         coalesce(sum(pf), 0), coalesce(sum(score_margin), 0), coalesce(sum(fgm_margin), 0),
         coalesce(sum(fga_margin), 0), coalesce(sum(fgm3_margin), 0), coalesce(sum(fga3_margin), 0),
         coalesce(sum(ftm_margin), 0), coalesce(sum(fta_margin), 0), coalesce(sum(oreb_margin), 0),
         coalesce(sum(dreb_margin), 0), coalesce(sum(ast_margin), 0), coalesce(sum(tov_margin), 0),
         coalesce(sum(stl_margin), 0), coalesce(sum(blk_margin), 0), coalesce(sum(pf_margin), 0),
         coalesce(sum(venue_index), 0)]::BIGINT[] AS sums,
        [count(score), count(fgm), count(fga), count(fgm3), count(fga3), count(ftm), count(fta),
         count(oreb), count(dreb), count(ast), count(tov), count(stl), count(blk), count(pf),
         count(score_margin), count(fgm_margin), count(fga_margin), count(fgm3_margin),
         count(fga3_margin), count(ftm_margin), count(fta_margin), count(oreb_margin),
         count(dreb_margin), count(ast_margin), count(tov_margin), count(stl_margin),
         count(blk_margin), count(pf_margin), count(venue_index)] AS counts
    FROM team_games
    GROUP BY season, team_id
)
SELECT season, team_id,
    [round_even(sums[i] * 10000 / nullif(counts[i], 0), 0) / 10000 FOR i IN range(1, 30)] AS means,
    round_even(wins * 10000 / games, 0) / 10000 AS wins_mean,
    round_even(losses * 10000 / games, 0) / 10000 AS losses_mean,
    sums, wins, losses, games,
    sums[2] / nullif(sums[3], 0) AS fg_pct,
    sums[4] / nullif(sums[5], 0) AS fg3_pct,
    sums[6] / nullif(sums[7], 0) AS ft_pct,
    (sums[12] - sums[11]) / games AS net_takeaways
FROM totals
