-- uses: team_games
SELECT DISTINCT season, team_id, day_num,
    count(*) OVER earlier AS prior_games,
    coalesce(sum(wins) OVER earlier, 0)::BIGINT AS prior_wins,
    sum(score_margin) OVER earlier / count(score_margin) OVER earlier AS score_margin_mean,
    coalesce(sum(fgm) OVER earlier, 0) / nullif(sum(fga) OVER earlier, 0) AS fg_pct
FROM team_games
WINDOW earlier AS (
    PARTITION BY season, team_id ORDER BY day_num::BIGINT
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
