"""Build team matchups and their features. Training and scoring share this code path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import prefix_columns
from rimcast.functions.parsing import matchup_id, parse_matchup_id, parse_seed_number
from rimcast.operators.pairs import unordered_pairs
from rimcast.operators.profiles import FEATURE_ARRAYS, FEATURE_COLUMNS, TEAM_SEASON
from rimcast.sources.folders import materialize

SIDES = ("first", "second")
TOURNAMENT = ["season", "league_id"]
CONTEXT_COLUMNS = tuple(
    f"{side}_{name}"
    for side in SIDES
    for name in ("team_name", "conf_abbrev", "power_conf")
)


def seed_numbers(entries: DataFrame) -> DataFrame:
    """Return one row per season and entrant, with the seed parsed from its bracket code."""
    return (
        entries.select(*TEAM_SEASON, "league_id", "bracket_code")
        .distinct()
        .withColumn("seed", parse_seed_number(F.col("bracket_code")))
    )


def entrant_seeds(entries: DataFrame) -> DataFrame:
    """Build the seed lookup. ``entered`` distinguishes an invalid code from a missing entry."""
    return seed_numbers(entries).select(
        *TEAM_SEASON, "seed", F.lit(True).alias("entered")
    )


def labelled_games(tourney_games: DataFrame) -> DataFrame:
    """Convert games to matchups with the higher team id first; ``label`` is 1 if that team won."""
    return tourney_games.select(
        "game_id",
        "season",
        F.greatest("w_team_id", "l_team_id").alias("first_team"),
        F.least("w_team_id", "l_team_id").alias("second_team"),
        (F.col("w_team_id") >= F.col("l_team_id")).cast("int").alias("label"),
    )


def winner_first(games: DataFrame) -> DataFrame:
    """Convert games to matchups with the winner first, keeping both scores."""
    return games.selectExpr(
        "season",
        "w_team_id AS first_team",
        "l_team_id AS second_team",
        "w_score",
        "l_score",
    )


def swap_sides(matchups: DataFrame) -> DataFrame:
    """Swap ``first_team`` and ``second_team``."""
    return matchups.withColumns(
        {"first_team": F.col("second_team"), "second_team": F.col("first_team")}
    )


def with_id_parts(rows: DataFrame) -> DataFrame:
    """Add the season and team columns parsed from ``id``, preserving its team order."""
    return rows.withColumns(parse_matchup_id(F.col("id")))


def parse_matchups(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates and parse their ids. Malformed ids are kept, with null fields."""
    return with_id_parts(candidates.distinct())


def entrants(entries: DataFrame) -> DataFrame:
    """Return the distinct teams in each tournament."""
    return entries.select(*TOURNAMENT, "team_id").distinct()


def _pair_teams(teams: DataFrame, *columns: Column | str) -> DataFrame:
    pairs = unordered_pairs(
        teams.withColumnRenamed("team_id", "team"), TOURNAMENT, "team"
    )
    keys = [matchup_id().alias("id"), *TOURNAMENT, "first_team", "second_team"]
    return pairs.select(*keys, *columns)


def all_matchups(entries: DataFrame) -> DataFrame:
    """Generate every pair of entrants within each tournament, with the lower team id first."""
    return _pair_teams(entrants(entries))


def team_features(profiles: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer join team profiles and seeds on season and team.

    The result is materialized so that games are aggregated only once for both sides of a matchup,
    and so that Spark can split partitions skewed by a hot team key in either join.
    """
    return materialize(profiles.join(entrant_seeds(entries), TEAM_SEASON, "full"))


def attach_sides(matchups: DataFrame, team_df: DataFrame) -> DataFrame:
    """Left join a table keyed by season and team to each side, as ``first_*`` and ``second_*``."""
    joined = matchups
    for side in SIDES:
        lookup = prefix_columns(
            team_df.withColumnRenamed("team_id", "team"), f"{side}_", ["season"]
        )
        joined = joined.join(lookup, ["season", f"{side}_team"], "left")
    return joined


def difference(name: str) -> Column:
    """Compute first minus second. Arrays are element-wise and null-filled if a side is missing."""
    if name not in FEATURE_ARRAYS:
        return F.expr(f"first_{name} - second_{name} AS diff_{name}")
    elementwise_diff = f"zip_with(first_{name}, second_{name}, (a, b) -> a - b)"
    null_array = f"array_repeat(NULL, {len(FEATURE_ARRAYS[name])})"
    return F.expr(f"coalesce({elementwise_diff}, {null_array}) AS diff_{name}")


def seed_columns() -> list[Column | str]:
    """Return both seed columns and their difference, for the output of ``attach_sides``."""
    return ["first_seed", "second_seed", difference("seed")]


def context_columns() -> list[Column | str]:
    """Return the name, conference and power flag columns and the conference wins difference."""
    return [*CONTEXT_COLUMNS, difference("conf_wins")]


def feature_columns() -> list[Column | str]:
    """Return the context columns, seed columns and 67 profile differences."""
    return [*context_columns(), *seed_columns(), *map(difference, FEATURE_COLUMNS)]


def _enrich_matchups(
    matchups: DataFrame,
    team_df: DataFrame,
    columns: list[Column | str],
    entered_only: bool,
) -> DataFrame:
    joined = attach_sides(matchups, team_df)
    if entered_only:
        joined = joined.where("first_entered")
    return joined.select(*matchups.columns, *columns)


def matchup_seeds(
    matchups: DataFrame, entries: DataFrame, entered_only: bool = False
) -> DataFrame:
    """Add both seeds. ``entered_only`` drops matchups whose first team has no entry."""
    return _enrich_matchups(
        matchups, entrant_seeds(entries), seed_columns(), entered_only
    )


def matchup_context(matchups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add both teams' context columns, which are null for a team without a profile."""
    return _enrich_matchups(matchups, profiles, context_columns(), entered_only=False)


def matchup_features(
    matchups: DataFrame, team_df: DataFrame, entered_only: bool = False
) -> DataFrame:
    """Add all features. ``entered_only`` drops matchups whose first team has no entry."""
    return _enrich_matchups(matchups, team_df, feature_columns(), entered_only)


def all_matchup_features(entries: DataFrame, team_df: DataFrame) -> DataFrame:
    """Return ``all_matchups`` with all feature columns.

    Team features are joined before pairing, so wide rows are shuffled once per team instead of
    once per matchup.
    """
    return _pair_teams(
        entrants(entries).join(team_df, TEAM_SEASON, "left"), *feature_columns()
    )
