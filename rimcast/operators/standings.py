"""Regular-season aggregations for interpreting and cross-checking team profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions import boxscore
from rimcast.functions.columns import column_range, flat_names, flat_values, name_at
from rimcast.operators.matchups import entrant_seeds
from rimcast.operators.ordering import QUARTILES, top_n_per_group
from rimcast.operators.profiles import (
    FEATURE_ARRAYS,
    FEATURE_COLUMNS,
    TEAM_SEASON,
    memberships,
    side_rows,
    team_games,
    team_records,
    with_team_name,
)

# An HLL sketch with 2^14 registers averages under 1% error and is near-exact at low cardinality.
_SKETCH_BITS = 14


def top_teams(games: DataFrame, teams: DataFrame, top_n: int = 40) -> DataFrame:
    """Return the ``top_n`` teams in each season by mean scoring margin."""
    records = team_records(games).where(F.col("score_margin_mean").isNotNull())
    leaders = top_n_per_group(
        records, [F.desc("score_margin_mean"), "team_id"], top_n, ["season"]
    )
    return with_team_name(leaders, teams).select(
        "season", "rank", "team_id", "team_name", "games", "wins", "score_margin_mean"
    )


def venue_records(games: DataFrame) -> DataFrame:
    """Sum wins, losses, margin and venue index by team, season and venue (home, away, neutral)."""
    venue = boxscore.team_venue(F.col("won"), F.col("winner_loc")).alias("venue")
    return (
        team_games(games)
        .groupBy(*TEAM_SEASON, venue)
        .agg(
            F.sum("wins").alias("wins"),
            F.sum("losses").alias("losses"),
            boxscore.total("score_margin").alias("score_margin_sum"),
            boxscore.total("venue_index").alias("venue_index_sum"),
        )
    )


def pregame_form(games: DataFrame) -> DataFrame:
    """Compute each team's season-to-date stats for every game day, excluding that day's games.

    Games are pre-aggregated by day, so the window has one row per day even if a team plays several.
    """
    daily_totals = (
        team_games(games)
        .groupBy(*TEAM_SEASON, "day_num")
        .agg(
            F.count("score_margin").alias("margins"),
            *[
                F.sum(name).alias(name)
                for name in ("games", "wins", "score_margin", "fgm", "fga")
            ],
        )
    )
    prior_days_window = (
        Window.partitionBy(*TEAM_SEASON)
        .orderBy("day_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior(name: str) -> Column:
        return F.coalesce(F.sum(name).over(prior_days_window), F.lit(0))

    return daily_totals.select(
        *TEAM_SEASON,
        "day_num",
        sum_prior("games").alias("prior_games"),
        sum_prior("wins").alias("prior_wins"),
        F.try_divide(sum_prior("score_margin"), sum_prior("margins")).alias(
            "score_margin_mean"
        ),
        F.try_divide(sum_prior("fgm"), sum_prior("fga")).alias("fg_pct"),
    )


def conference_summary(
    games: DataFrame,
    team_conferences: DataFrame,
    entries: DataFrame,
    conferences: DataFrame,
) -> DataFrame:
    """Compute team and entrant counts, record and pooled shooting rates per conference season."""
    team_rows = team_games(games)
    sum_cols = ["wins", "losses", *column_range(team_rows.columns, "fgm", "fta")]
    per_team = team_rows.groupBy(*TEAM_SEASON).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    per_conference = (
        per_team.join(memberships(team_conferences).dropna(), TEAM_SEASON)
        .join(entrant_seeds(entries), TEAM_SEASON, "left")
        .groupBy("season", "conf_abbrev")
        .agg(
            F.count("*").alias("team_count"),
            F.count("entered").alias("entrants"),
            F.sum("wins").alias("wins"),
            F.sum("losses").alias("losses"),
            *boxscore.shooting_rates(boxscore.total),
        )
    )
    return per_conference.join(conferences, "conf_abbrev", "left").select(
        "season", "conf_abbrev", "description", *per_conference.columns[2:]
    )


def conference_head_to_head(games: DataFrame, team_conferences: DataFrame) -> DataFrame:
    """Compute head-to-head results for each pair of conferences that played in a season.

    Results are relative to ``conf_a``, the conference that sorts first in byte order. To limit
    skew, games are pre-aggregated by the winner's conference before joining on the losing team, so
    each loser contributes at most one row per season and conference to that join.
    """
    members = memberships(team_conferences)
    margin = boxscore.winning_margin()
    w_conf, l_conf = F.col("w_conf"), F.col("l_conf")
    signed_sum = F.when(w_conf < l_conf, F.col("margin_sum")).otherwise(
        -F.col("margin_sum")
    )
    return (
        games.join(
            members.toDF("season", "w_team_id", "w_conf"), ["season", "w_team_id"]
        )
        .groupBy("season", "w_conf", "l_team_id")
        .agg(
            F.count("*").alias("games"),
            F.count(margin).alias("scored"),
            F.sum(margin).alias("margin_sum"),
        )
        .join(members.toDF("season", "l_team_id", "l_conf"), ["season", "l_team_id"])
        .where(w_conf != l_conf)
        .groupBy(
            "season",
            F.least(w_conf, l_conf).alias("conf_a"),
            F.greatest(w_conf, l_conf).alias("conf_b"),
        )
        .agg(
            F.sum("games").alias("games"),
            boxscore.total(F.when(w_conf < l_conf, F.col("games"))).alias("a_wins"),
            F.try_divide(F.sum(signed_sum), F.sum("scored")).alias("a_margin_mean"),
        )
        .select(
            "season",
            "conf_a",
            "conf_b",
            boxscore.power_conference_flag(F.col("conf_a")).alias("a_power"),
            boxscore.power_conference_flag(F.col("conf_b")).alias("b_power"),
            "games",
            "a_wins",
            "a_margin_mean",
        )
    )


def _ordered_pair(left: str, right: str) -> list[Column]:
    return [
        F.least(left, right).alias("lower"),
        F.greatest(left, right).alias("higher"),
    ]


def head_to_head(matchups: DataFrame, games: DataFrame) -> DataFrame:
    """Return same-season head-to-head results for each matchup of two distinct teams."""
    lower_id_won = F.col("w_team_id") < F.col("l_team_id")
    pair_stats = games.groupBy("season", *_ordered_pair("w_team_id", "l_team_id")).agg(
        F.count("*").alias("meetings"),
        F.count_if(lower_id_won).alias("lower_wins"),
        F.avg(boxscore.team_margin(lower_id_won)).alias("lower_margin"),
        F.max("day_num").alias("last_day"),
    )
    lower_id_first = F.col("first_team") < F.col("second_team")
    wins = F.col("lower_wins")
    margin = F.col("lower_margin")
    return (
        matchups.where("season IS NOT NULL AND first_team <> second_team")
        .select("*", *_ordered_pair("first_team", "second_team"))
        .join(pair_stats, ["season", "lower", "higher"], "left")
        .fillna(0, ["meetings", "lower_wins"])
        .select(
            *matchups.columns,
            "meetings",
            F.when(lower_id_first, wins)
            .otherwise(F.col("meetings") - wins)
            .alias("first_wins"),
            F.when(lower_id_first, margin)
            .otherwise(0 - margin)
            .alias("first_margin_mean"),
            "last_day",
        )
    )


def distinct_opponents(games: DataFrame) -> DataFrame:
    """Return each team's exact game count and approximate distinct opponent count."""
    opponent = F.nullif("opponent_id", "team_id")
    return (
        side_rows(games, stats=())
        .groupBy("team_id")
        .agg(
            F.count("*").alias("games"),
            F.hll_sketch_estimate(F.hll_sketch_agg(opponent, _SKETCH_BITS)).alias(
                "opponents"
            ),
        )
    )


def profile_quartiles(
    season_stats: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per season and feature."""
    values = F.posexplode(flat_values(FEATURE_COLUMNS, FEATURE_ARRAYS)).alias(
        "position", "value"
    )
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    feature = name_at(flat_names(FEATURE_COLUMNS, FEATURE_ARRAYS), F.col("position"))
    return (
        season_stats.select("season", values)
        .groupBy("season", "position")
        .agg(
            feature.alias("feature"),
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
        .drop("position")
    )
