"""Data quality checks for box scores, referential integrity, snapshots and candidate lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.boxscore import SHOOTING_RATES, WINNER_VENUE_INDEX, total
from rimcast.functions.columns import name_at, names_where, quoted
from rimcast.operators.copies import count_copies
from rimcast.operators.matchups import TOURNAMENT, attach_sides, entrants
from rimcast.operators.profiles import TEAM_SEASON, side_rows
from rimcast.sources.frames import union_by_name
from rimcast.sources.schemas import BASE_SNAPSHOT, STATS

DUPLICATE_RULE = "repeated"


def _on_either_side(templates: Iterable[str]) -> Column:
    """Combine SQL condition templates with OR, substituting each side's prefix for ``{0}``."""
    return F.expr(
        " OR ".join(
            template.format(prefix) for template in templates for prefix in ("w_", "l_")
        )
    )


def check_box_scores(games: DataFrame) -> DataFrame:
    """Deduplicate and validate games, adding a ``copies`` count and a ``broken_rules`` array."""
    rules = {
        DUPLICATE_RULE: F.col("copies") > 1,
        "self_game": F.col("w_team_id") == F.col("l_team_id"),
        "no_lead": F.col("w_score") <= F.col("l_score"),
        "bad_venue": F.isnull("winner_loc")
        | ~F.col("winner_loc").isin(*WINNER_VENUE_INDEX),
        "null_stat": _on_either_side(f"{{0}}{stat} IS NULL" for stat in STATS),
        "negative_stat": _on_either_side(f"{{0}}{stat} < 0" for stat in STATS),
        "made_over_tried": _on_either_side(
            f"{{0}}{made} > {{0}}{attempted}"
            for made, attempted in SHOOTING_RATES.values()
        ),
        "score_mismatch": _on_either_side(
            ["{0}score <> 2L * {0}fgm + {0}fgm3 + {0}ftm"]
        ),
    }
    return count_copies(games, "game_id").withColumn("broken_rules", names_where(rules))


def check_key_integrity(
    games: DataFrame,
    tourney_games: DataFrame,
    conf_games: DataFrame,
    team_conferences: DataFrame,
    entries: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Find teams whose missing or duplicate keys would drop or distort rows; one row per problem.

    Per-team flags from each table are unioned and aggregated once, which avoids pairwise joins.
    """

    def flag_teams(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(*TEAM_SEASON, F.lit(True).alias(flag_col))

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    team_flags = union_by_name(
        [
            side_rows(games, stats=())
            .groupBy(*TEAM_SEASON, "day_num")
            .agg(
                F.lit(True).alias("plays"),
                has_multiple_values("game_id").alias("busy_day"),
            )
            .drop("day_num"),
            conf_games.groupBy("season", F.col("w_team_id").alias("team_id")).agg(
                has_multiple_values("conf_abbrev").alias("several_codes")
            ),
            flag_teams(side_rows(tourney_games, stats=()), "in_tournament"),
            flag_teams(team_conferences.dropna(subset="conf_abbrev"), "has_conference"),
            flag_teams(entries, "entered"),
        ]
    )
    flag_cols = [name for name in team_flags.columns if name not in TEAM_SEASON]
    rules = {
        "unknown_team": "plays AND listed IS NULL",
        "no_conference": "plays AND NOT has_conference",
        "two_games_one_day": "busy_day",
        "two_conferences": "several_codes",
        "entry_without_games": "entered AND NOT plays",
        "played_without_entry": "in_tournament AND NOT entered",
    }
    violations = names_where(
        {name: F.expr(condition) for name, condition in rules.items()}
    )
    return (
        team_flags.groupBy(*TEAM_SEASON)
        .agg(*[(F.count_if(flag_col) > 0).alias(flag_col) for flag_col in flag_cols])
        .join(
            teams.selectExpr("team_id", "true AS listed").distinct(), "team_id", "left"
        )
        .select(F.explode(violations).alias("problem"), *TEAM_SEASON)
    )


def snapshot_changes(
    games: DataFrame, conf_games: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find teams whose games, wins, conference wins or entry differ between the two snapshots."""
    events = union_by_name(
        [
            side_rows(games, stats=()).selectExpr(
                *TEAM_SEASON, "snapshot", "true AS games", "won AS wins"
            ),
            conf_games.selectExpr(
                "season", "w_team_id AS team_id", "snapshot", "true AS conf_wins"
            ),
            entries.selectExpr(*TEAM_SEASON, "snapshot", "true AS entered"),
        ]
    )
    metrics = ("games", "wins", "conf_wins", "entered")
    snapshot_filters = {
        "base": F.col("snapshot") == BASE_SNAPSHOT,
        "newer": F.lit(True),
    }

    def aggregate_metric(metric: str, snapshot: str) -> Column:
        count = F.count_if(F.col(metric) & snapshot_filters[snapshot])
        return (count > 0 if metric == "entered" else count).alias(
            f"{snapshot}_{metric}"
        )

    return (
        events.groupBy(*TEAM_SEASON)
        .agg(
            *[
                aggregate_metric(metric, snapshot)
                for metric in metrics
                for snapshot in snapshot_filters
            ]
        )
        .where(" OR ".join(f"base_{metric} <> newer_{metric}" for metric in metrics))
    )


def candidate_coverage(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count how many of each tournament's possible pairings the parsed ``candidates`` cover.

    The number of possible pairings is computed as n * (n - 1) / 2, without enumerating them.
    """
    teams = entrants(entries)
    candidate_pairs = (
        candidates.where("first_team <> second_team")
        .groupBy(
            "season",
            F.least("first_team", "second_team").alias("first_team"),
            F.greatest("first_team", "second_team").alias("second_team"),
        )
        .agg(F.count("*").alias("ids"))
    )
    coverage = (
        attach_sides(candidate_pairs, teams)
        .where("first_league_id = second_league_id")
        .groupBy("season", F.col("first_league_id").alias("league_id"))
        .agg(
            F.count("*").alias("covered_pairs"),
            F.count_if(F.col("ids") > 1).alias("doubled_pairs"),
        )
    )
    return (
        teams.groupBy(*TOURNAMENT)
        .agg(F.count("*").alias("entrants"))
        .withColumn("possible_pairs", F.expr("entrants * (entrants - 1) div 2"))
        .join(coverage, TOURNAMENT, "left")
        .fillna(0, ["covered_pairs", "doubled_pairs"])
        .selectExpr(
            *TOURNAMENT,
            "entrants",
            "possible_pairs",
            "covered_pairs",
            "possible_pairs - covered_pairs AS missing_pairs",
            "doubled_pairs",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and, for strings, total length in one scan."""

    def profile_column(name: str, dtype: str) -> Column:
        column = quoted(name)
        length = (
            total(F.length(column)) if dtype == "string" else F.lit(None).cast("bigint")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({column}) AS null_count"),
            length.alias("text_length"),
        )

    column_profiles = F.array(
        *[profile_column(name, dtype) for name, dtype in df.dtypes]
    )
    return df.agg(column_profiles.alias("columns")).select(F.inline("columns"))


def profile_values(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row, null and exact distinct counts for each non-grouping column per ``group_col``.

    Integer columns also get a mean. The table is scanned once, and value counts are partially
    aggregated before the shuffle.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != group_col}
    int_indices = [
        index
        for index, dtype in enumerate(dtypes.values())
        if dtype in ("int", "bigint")
    ]
    string_values = F.array(*[F.col(quoted(name)).cast("string") for name in dtypes])
    value, frequency = F.col("cell"), F.col("count")
    numeric_value = F.when(
        F.col("place").isin(int_indices), value.try_cast("decimal(19, 0)")
    )
    non_null_count = F.sum(F.when(value.isNotNull(), frequency).otherwise(0))
    return (
        df.select(group_col, F.posexplode(string_values).alias("place", "cell"))
        .groupBy(group_col, "place", "cell")
        .count()
        .groupBy(group_col, name_at(list(dtypes), F.col("place")).alias("column_name"))
        .agg(
            F.sum(frequency).alias("row_count"),
            (F.sum(frequency) - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.try_divide(
                F.sum(numeric_value * frequency).cast("double"), non_null_count
            ).alias("number_mean"),
        )
    )
