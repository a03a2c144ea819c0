"""Aggregate box scores into one profile per team and season.

Games are scanned once and partially aggregated before the shuffle, which avoids skew: even a team
that plays a third of all games shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rimcast.functions import boxscore
from rimcast.functions.columns import columns_matching, common_suffixes, quoted
from rimcast.sources.schemas import STATS

TEAM_SEASON = ["season", "team_id"]

# Element order of the ``means`` and ``sums`` arrays.
MEASURES = (*STATS, *(f"{stat}_margin" for stat in STATS), "venue_index")

# The columns that hold a profile's 67 features, and the element names of the two array columns.
FEATURE_COLUMNS = (
    "means",
    "wins_mean",
    "losses_mean",
    "sums",
    "wins",
    "losses",
    "games",
    *boxscore.SHOOTING_RATES,
    "net_takeaways",
)
FEATURE_ARRAYS = {
    "means": tuple(f"{measure}_mean" for measure in MEASURES),
    "sums": tuple(f"{measure}_sum" for measure in MEASURES),
}


def side_rows(
    contests: DataFrame,
    stats: Sequence[str],
    winner: str = "w_",
    loser: str = "l_",
    contestant: str = "team_id",
) -> DataFrame:
    """Unpivot each contest into one row for the winner and one for the loser.

    Winner and loser columns are matched by name, ignoring their prefixes. The output has the
    unprefixed input columns, then ``won``, the contestant, ``opponent_id``, the contestant's
    ``stats`` and each ``<stat>_margin`` (the contestant's value minus the opponent's).
    """
    dtypes = dict(contests.dtypes)

    def build_side_sql(name: str, prefix_if_won: str, prefix_if_lost: str) -> str:
        return (
            f"if(won, {quoted(prefix_if_won + name)}, {quoted(prefix_if_lost + name)})"
        )

    def build_margin_sql(stat: str) -> str:
        wide_type = "bigint" if dtypes[winner + stat].endswith("int") else "double"
        return f"({wide_type}({quoted(winner + stat)}) - {quoted(loser + stat)}) * if(won, 1, -1)"

    return contests.selectExpr("*", "explode(array(true, false)) AS won").selectExpr(
        *[quoted(name) for name in dtypes if not name.startswith((winner, loser))],
        "won",
        f"{build_side_sql(contestant, winner, loser)} AS {quoted(contestant)}",
        f"{build_side_sql(contestant, loser, winner)} AS opponent_id",
        *[f"{build_side_sql(stat, winner, loser)} AS {quoted(stat)}" for stat in stats],
        *[f"{build_margin_sql(stat)} AS {quoted(stat + '_margin')}" for stat in stats],
    )


def team_games(games: DataFrame) -> DataFrame:
    """Return one row per game and team, with stats, margins, venue index and result flags."""
    won = F.col("won")
    return side_rows(games, STATS).withColumns(
        {
            "wins": won.cast("int"),
            "losses": (~won).cast("int"),
            "venue_index": boxscore.venue_index(won, F.col("winner_loc")),
            "games": F.lit(1),
        }
    )


def season_totals(games: DataFrame) -> DataFrame:
    """Aggregate wins, games, and each measure's sum and non-null count per team and season.

    Unlike rounded means, these totals are additive across different sets of games.
    """

    def aggregate_measures(template: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(measure) for measure in MEASURES)})"
        )

    return (
        team_games(games)
        .groupBy(*TEAM_SEASON)
        .agg(
            aggregate_measures("coalesce(sum({}), 0)").alias("sums"),
            aggregate_measures("count({})").alias("counts"),
            F.sum("wins").alias("wins"),
            F.count("*").alias("games"),
        )
    )


def features_from_totals() -> list[Column]:
    """Return the expressions that derive a profile's features from a ``season_totals`` row."""
    wins, games = F.col("wins"), F.col("games")

    def get_sum(measure: str) -> Column:
        return F.col("sums")[MEASURES.index(measure)]

    return [
        F.zip_with("sums", "counts", boxscore.rounded_mean).alias("means"),
        boxscore.rounded_mean(wins, games).alias("wins_mean"),
        boxscore.rounded_mean(games - wins, games).alias("losses_mean"),
        F.col("sums"),
        wins,
        (games - wins).alias("losses"),
        games,
        *boxscore.shooting_rates(get_sum),
        boxscore.net_takeaways(get_sum, games),
    ]


def team_season_stats(games: DataFrame) -> DataFrame:
    """Compute the 67 features per team and season. Game rows are not deduplicated."""
    return season_totals(games).select(*TEAM_SEASON, *features_from_totals())


def team_records(games: DataFrame) -> DataFrame:
    """Compute only the win-loss record, scoring margin and rates. Supports streaming input."""
    game_count = F.count("*")
    mean_margin = boxscore.rounded_mean(F.sum("score_margin"), F.count("score_margin"))
    return (
        team_games(games)
        .groupBy(*TEAM_SEASON)
        .agg(
            game_count.alias("games"),
            F.sum("wins").alias("wins"),
            F.sum("losses").alias("losses"),
            mean_margin.alias("score_margin_mean"),
            *boxscore.shooting_rates(boxscore.total),
            boxscore.net_takeaways(boxscore.total, game_count),
        )
    )


def conference_wins(conf_games: DataFrame) -> DataFrame:
    """Count conference tournament wins per season and team, regardless of conference code."""
    winner = F.col("w_team_id").alias("team_id")
    return conf_games.groupBy("season", winner).agg(F.count("*").alias("conf_wins"))


def memberships(team_conferences: DataFrame) -> DataFrame:
    """Return the deduplicated conference memberships per team and season."""
    return team_conferences.select(*TEAM_SEASON, "conf_abbrev").distinct()


def with_team_name(
    df: DataFrame,
    teams: DataFrame,
    key_col: str = "team_id",
    output_col: str = "team_name",
) -> DataFrame:
    """Look up the team name by ``key_col`` and add it as ``output_col``; null for unknown teams."""
    team_names = teams.select(
        F.col("team_id").alias(key_col), F.col("team_name").alias(output_col)
    )
    return df.join(team_names.distinct(), key_col, "left")


def team_profiles(
    games: DataFrame,
    conf_games: DataFrame,
    team_conferences: DataFrame,
    teams: DataFrame | None = None,
) -> DataFrame:
    """Build season features enriched with conference, power flag, conference wins and team name.

    The name is null unless ``teams`` is given. Conferences and wins are first reduced to one row
    per team and season, so duplicates cannot fan out the joins. The join key matches the
    features' grouping key, which avoids reshuffling them.
    """
    profiles = (
        team_season_stats(games)
        .join(conference_wins(conf_games), TEAM_SEASON, "left")
        .join(memberships(team_conferences), TEAM_SEASON, "left")
    )
    if teams is None:
        profiles = profiles.withColumn("team_name", F.lit(None).cast("string"))
    else:
        profiles = with_team_name(profiles, teams)
    return profiles.select(
        *TEAM_SEASON,
        "team_name",
        "conf_abbrev",
        boxscore.power_conference_flag(F.col("conf_abbrev")).alias("power_conf"),
        *FEATURE_COLUMNS,
        F.coalesce("conf_wins", F.lit(0)).alias("conf_wins"),
    )


def shared_stats(
    contests: DataFrame,
    winner: str = "w_",
    loser: str = "l_",
    contestant: str = "team_id",
) -> list[str]:
    """Return the unprefixed names of the numeric stats present for both winner and loser."""
    numeric_cols = [
        field.name
        for field in contests.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [
        suffix
        for suffix in common_suffixes(numeric_cols, winner, loser)
        if suffix != contestant
    ]


def contest_profiles(
    contests: DataFrame,
    stats: Sequence[str] | str = "",
    group_cols: Sequence[str] = (),
    *,
    winner: str = "w_",
    loser: str = "l_",
    contestant: str = "team_id",
    prefix: str = "",
) -> DataFrame:
    """Aggregate any two-sided contests into games, wins, means and sums per group and contestant.

    ``stats`` is a list of names, such as a slice of ``shared_stats``, or a case-insensitive pattern
    to search for in the shared stat names. Each stat is aggregated as a raw value and as a margin.
    """
    if isinstance(stats, str):
        stats = columns_matching(
            shared_stats(contests, winner, loser, contestant), stats
        )
    agg_exprs = [F.count("*").alias("games"), F.count_if("won").alias("wins")]
    for measure in [*stats, *(f"{stat}_margin" for stat in stats)]:
        value = F.col(quoted(measure))
        agg_exprs += [
            boxscore.rounded_mean(F.sum(value), F.count(value)).alias(
                f"{prefix}{measure}_mean"
            ),
            boxscore.total(value).alias(f"{prefix}{measure}_sum"),
        ]
    unpivoted = side_rows(contests, stats, winner, loser, contestant)
    return unpivoted.groupBy(*map(quoted, [*group_cols, contestant])).agg(*agg_exprs)
