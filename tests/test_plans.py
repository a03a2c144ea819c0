"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from rimcast.operators import matchups, ratings, standings
from rimcast.plans.catalog import QUERIES
from rimcast.sources.folders import materialize
from tests.helpers import assert_rows_equal, configured, final_plan, make_game, table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize(
    "name", ["team_season_stats", "venue_records", "custom_contest_profiles"]
)
def test_games_are_scanned_once_and_partially_aggregated_before_one_shuffle(
    spark, small_dir, name
):
    plan = final_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_")
    assert "Python" not in plan


def test_top_teams_query_prunes_columns_and_pushes_down_window_limit(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(QUERIES["top_teams_per_season"](spark, small_dir))
    scanned_cols = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(season.*)>", plan)[1]
    )
    assert scanned_cols == ["season", "w_team_id", "w_score", "l_team_id", "l_score"]
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_snapshot_and_season_filters_are_pushed_down(spark, history):
    games_df = history.tables.base_snapshot().in_seasons(2012, 2013)["regular_games"]
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(games_df.select("game_id"))
    assert "EqualTo(snapshot,1)" in plan and "GreaterThanOrEqual(season,2012)" in plan


@pytest.mark.parametrize("hot_side", matchups.SIDES)
def test_hot_key_lookups_use_skew_join_when_broadcast_is_disabled(
    spark, history, hot_side
):
    def make_team_col(side: str) -> Column:
        uniform_offset = F.pmod(F.xxhash64("id", F.lit(side)), 250)
        offset = (
            uniform_offset * (F.col("id") % 2) if side == hot_side else uniform_offset
        )
        return (20_001 + offset).alias(f"{side}_team")

    pairs_df = materialize(
        spark.range(60_000, numPartitions=8).select(
            F.hash("id").alias("w_score"),
            F.lit(2012).alias("season"),
            *map(make_team_col, matchups.SIDES),
        )
    )
    games_df = pairs_df.selectExpr(
        "season",
        "first_team AS w_team_id",
        "second_team AS l_team_id",
        "w_score",
        "0 AS l_score",
    )
    tables = history.tables
    joined_dfs = [
        history.features(pairs_df).select("w_score", "diff_games"),
        matchups.matchup_seeds(pairs_df, tables["tourney_entries"]),
    ]
    if hot_side == "first":
        joined_dfs.append(
            standings.conference_head_to_head(games_df, tables["team_conferences"])
        )
    with configured(spark, NO_BROADCASTS | SKEW_JOIN_CONF):
        for joined_df in joined_dfs:
            assert "skew=true" in final_plan(joined_df)


def test_games_are_aggregated_before_skew_prone_join_on_losing_team(spark, small_dir):
    with configured(spark, NO_BROADCASTS):
        plan = final_plan(QUERIES["conference_head_to_head"](spark, small_dir))
    exchange_end = re.search(
        r"Exchange hashpartitioning\(season#\d+, l_team_id", plan
    ).end()
    assert re.search(r"(\w+)(Aggregate|Join)", plan[exchange_end:])[2] == "Aggregate"


def test_rating_iteration_shuffles_one_partial_sum_per_opponent(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(ratings, "materialize", materialize_spy)
    ratings_df = ratings.adjusted_margins(
        table(spark, "regular_games", [make_game(1, 1, 2)]), steps=1
    )
    assert_rows_equal(ratings_df, [(2012, 1, 1, 10.0, 5.0), (2012, 2, 1, -10.0, -5.0)])
    assert plans[-1].count("partial_sum") == 1 and "partial_count" not in plans[-1]
    assert not re.search(r"hashpartitioning\([^)]*slice", plans[-1])


@pytest.mark.parametrize(("seasons", "tasks_each"), [(1, 8), (4, 2)])
def test_season_partitioner_allocates_partitions_proportionally(
    spark, seasons, tasks_each
):
    df = spark.range(400, numPartitions=1).selectExpr(
        f"int(2010 + id % {seasons}) AS season",
        "id AS opponent_id",
        "0L AS slice",
        "1L AS games",
    )
    partitioned_df = ratings._season_partitioner(df, 8)(df).select(
        "season", F.spark_partition_id()
    )
    assignments = set(partitioned_df.collect())
    assert (
        len(assignments)
        == seasons * tasks_each
        == len({partition for _, partition in assignments})
    )
