"""Team ratings from scoring margins adjusted for strength of schedule."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.operators.profiles import TEAM_SEASON, side_rows
from rimcast.sources.folders import materialize
from rimcast.sources.frames import cached, union_by_name

OPPONENTS_PER_SLICE = 200_000
_STEPS_PER_CHECKPOINT = 5
_LOOKUP_KEY = ["season", "opponent_id", "slice", "task"]


def adjusted_margins(
    games: DataFrame, steps: int = 20, opponents_per_slice: int = OPPONENTS_PER_SLICE
) -> DataFrame:
    """Compute the raw mean margin and an opponent-adjusted ``rating`` per team and season.

    Ratings start at 0. Each iteration moves a team's rating halfway to the per-game mean of its
    margin plus the opponent's rating. Games with a missing score or the same team on both sides
    are excluded.

    The schedule is partitioned once, so each join shuffles only the ratings. Hot keys (teams with
    very many opponents) are salted into slices, with the rating replicated to each slice. Each
    season spans few partitions, so partial aggregation combines most of a team's opponents before
    each iteration's shuffle.
    """
    num_slices = F.ceil(F.count("meetings") / opponents_per_slice).alias("slices")
    pairings = materialize(
        side_rows(games, ["score"])
        .where("score_margin IS NOT NULL AND team_id <> opponent_id")
        .groupBy(*TEAM_SEASON, "opponent_id")
        .agg(F.count("*").alias("meetings"), F.sum("score_margin").alias("margin"))
    )
    ratings = materialize(
        pairings.groupBy(*TEAM_SEASON).agg(
            *_record_aggregates(), F.lit(0.0).alias("rating"), num_slices
        )
    )
    partition_by_season = _season_partitioner(
        ratings, pairings.rdd.getNumPartitions() or 1
    )
    with cached(partition_by_season(_salted_schedule(pairings, ratings))) as schedule:
        for step in range(1, steps + 1):
            ratings = _update_ratings(
                schedule, partition_by_season(_replicate_ratings(ratings))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                ratings = materialize(ratings)
    return ratings.drop("slices")


def _record_aggregates() -> list[Column]:
    games = F.sum("meetings")
    return [games.alias("games"), (F.sum("margin") / games).alias("raw_margin")]


def _season_partitioner(
    teams: DataFrame, tasks: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that hash-partitions each season's rows by opponent and slice.

    Each season spans only as many partitions as the largest season needs.
    """
    seasons = teams.groupBy("season").agg(F.sum("games").alias("games"))
    [max_season_fraction] = seasons.agg(F.max("games") / F.sum("games")).first()
    partitions_per_season = math.ceil(tasks * (max_season_fraction or 1))
    offset = F.pmod(F.xxhash64("opponent_id", "slice"), F.lit(partitions_per_season))
    partition_id = F.pmod(
        F.col("season").cast("bigint") * partitions_per_season + offset, F.lit(tasks)
    ).cast("int")
    return lambda df: df.withColumn("task", partition_id).repartitionById(tasks, "task")


def _salted_schedule(pairings: DataFrame, teams: DataFrame) -> DataFrame:
    """Salt the pairings and add a row per team that holds its record and joins to its rating."""
    hot_keys = teams.where("slices > 1").selectExpr(
        "season", "team_id AS opponent_id", "slices"
    )
    salted = (
        pairings.join(hot_keys, ["season", "opponent_id"], "left")
        .withColumn(
            "slice", F.pmod(F.xxhash64("team_id"), F.coalesce("slices", F.lit(1)))
        )
        .drop("slices", "margin")
    )
    self_pairings = teams.drop("rating").selectExpr(
        "*", "team_id AS opponent_id", "0L AS slice"
    )
    return union_by_name([salted, self_pairings])


def _replicate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        "season",
        "team_id AS opponent_id",
        "explode(sequence(0L, slices - 1)) AS slice",
        "rating",
    )


def _update_ratings(schedule: DataFrame, replicated_ratings: DataFrame) -> DataFrame:
    current_rating = F.max(F.when(F.col("meetings").isNull(), F.col("rating")))
    games = F.max("games")
    raw_margin = F.max("raw_margin")
    target_rating = raw_margin + F.sum(F.col("meetings") * F.col("rating")) / games
    return (
        schedule.join(replicated_ratings.hint("shuffle_hash"), _LOOKUP_KEY)
        .groupBy(*TEAM_SEASON)
        .agg(
            games.alias("games"),
            raw_margin.alias("raw_margin"),
            ((current_rating + target_rating) / 2).alias("rating"),
            F.max("slices").alias("slices"),
        )
    )
