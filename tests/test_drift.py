"""Tests for training-to-scoring feature drift against hand-computed and brute-force results."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimcast.jobs.audit import compute_candidate_drift
from rimcast.jobs.history import History
from rimcast.operators import drift, matchups
from rimcast.operators.drift import predictor_drift
from rimcast.operators.ordering import running_totals
from rimcast.sources.folders import materialize
from rimcast.sources.frames import create_small_df
from rimcast.sources.tables import Tables
from tests.helpers import make_arrow_table, assert_rows_equal, final_plan, collect_rows

SCHEMA = "first_conf_abbrev string, a int, b double, c double, beyond int"


def test_drift_handles_ties_floating_point_error_and_nulls(spark):
    training = [("x", a, 0.3, 1.0, 0) for a in (1, 2, 2, 4)]
    scoring = [("x", a, 0.1 + 0.2, None, 0) for a in (0, 3, 4, 5, 5, None)]
    dfs = (create_small_df(spark, rows, SCHEMA) for rows in (training, scoring))
    assert_rows_equal(
        predictor_drift(*dfs, "a", "c"),
        [
            ("a", 1, 4, 5, 1, 2.25, 3.4, 3, 3 / 4 - 1 / 5),
            ("b", 2, 4, 6, 0, 0.3, 0.3, 0, 0.0),
            ("c", 3, 4, 0, 6, 1.0, None, None, None),
        ],
    )


def test_drift_returns_one_row_per_column_for_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert_rows_equal(
        predictor_drift(empty_df, empty_df, "b", "b"), [("b", 1, 0, 0, 0, *[None] * 4)]
    )
    with pytest.raises(ValueError, match="first_conf_abbrev"):
        predictor_drift(empty_df, empty_df, "first_conf_abbrev", "b")


def reference_gaps(training_df, scoring_df):
    """Yield each column's name, out-of-range count and KS distance, using a full sort."""
    tables = [
        df.select([F.round(name, 9).alias(name) for name in df.columns]).toArrow()
        for df in (training_df, scoring_df)
    ]
    for name in training_df.columns:
        train, score = (np.sort(table[name].drop_null()) for table in tables)
        pooled = np.r_[train, score]
        cdfs = [
            np.searchsorted(sample, pooled, "right") / len(sample)
            for sample in (train, score)
        ]
        in_range = np.searchsorted(score, train[-1], "right") - np.searchsorted(
            score, train[0]
        )
        yield name, len(score) - in_range, np.abs(cdfs[0] - cdfs[1]).max()


def assert_gaps_are_exact(training_df, scoring_df):
    drift_df = predictor_drift(
        training_df, scoring_df, training_df.columns[0], training_df.columns[-1]
    )
    actual_df = drift_df.select("predictor", "out_of_range", "distance")
    assert sorted(collect_rows(actual_df)) == sorted(
        reference_gaps(training_df, scoring_df)
    )


def test_drift_matches_brute_force_for_edge_cases_and_duplicates(spark):
    def make_sample(size, seed):
        df = spark.range(size, numPartitions=3).selectExpr(
            f"randn({seed}) + {seed} / 10 AS shifted",
            f"1e9 + rand({seed}) AS far_from_zero",
            f"randn({seed}) * 1e-8 AS tiny",
            f"if(id % 5 = 0, 0.25, randn({seed})) AS one_common_value",
            f"if(id % 3 = 0, NULL, rint(randn({seed}) * {seed})) AS few_or_null",
            f"if(id < {seed}, 1e300, randn({seed})) AS outliers",
            f"if(id < {seed}, double('-inf'), randn({seed})) AS infinite",
            f"if(id < 99 * {seed}, double('nan'), randn({seed})) AS not_a_number",
            "0D AS zero",
        )
        return df.union(df.where("shifted > 1"))

    assert_gaps_are_exact(make_sample(900, 1), make_sample(1500, 2))


def test_few_values_are_sorted_even_without_drift(spark, monkeypatch):
    size, sorted_row_counts = 40_000, []

    def running_totals_spy(df, *args):
        sorted_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(drift, "running_totals", running_totals_spy)
    ids_df = spark.range(size, numPartitions=2)
    assert_gaps_are_exact(
        *(ids_df.select(F.randn(seed).alias("a")) for seed in (10, 20))
    )
    assert 0 < sum(sorted_row_counts) < size / 2


@pytest.fixture
def counting_plans(spark, monkeypatch):
    """Capture the physical plans of the per-predictor and per-band counts."""
    plans = []

    def materialize_spy(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(drift, "materialize", materialize_spy)
    predictor_drift(spark.range(9), spark.range(5), "id", "id")
    return [plan for plan in plans if "posexplode" in plan]


def test_exploded_values_are_aggregated_without_union(counting_plans):
    assert ["Union" in plan for plan in counting_plans] == [False, False]


def test_band_counts_are_hash_partitioned_by_band_only(counting_plans):
    assert re.search(r"hashpartitioning\(band#\d+L, \d+\)", counting_plans[-1])


def test_fast_round_matches_spark_round_near_ties_and_at_any_magnitude(spark):
    midpoint_expr = "(floor(randn(1) * pow(10, id % 20)) + 0.5D) / 1e9"
    values_df = spark.range(20_000).selectExpr(
        f"explode(array({midpoint_expr}, randn(2) * pow(10, id % 40 - 20))) AS value"
    )
    assert values_df.where(
        drift._fast_round(F.col("value")) != F.round("value", 9)
    ).isEmpty()


@pytest.mark.parametrize("seasons", [[], [2014, 2017]])
def test_feature_join_is_limited_to_candidate_seasons(
    spark, small_dir, tmp_path, monkeypatch, seasons
):
    entries_df = Tables(spark, small_dir)["tourney_entries"].where(
        F.col("season").isin(seasons)
    )
    valid_ids = [row.id for row in matchups.all_matchups(entries_df).collect()]
    # The malformed IDs are synthetic test data.
    ids = [
        *valid_ids,
        *valid_ids[:3],
        None,
        "",
        "x_1_2",
        *(f"{season}_1" for season in seasons),
    ]
    rows = [*((matchup_id, 2) for matchup_id in ids), ("2012_1_2", 1)]
    pq.write_table(
        make_arrow_table("candidate_matchups", rows), path := tmp_path / "asked"
    )
    history = History(Tables(spark, small_dir, paths={"candidate_matchups": path}))
    candidates_df = matchups.parse_matchups(
        history.tables["candidate_matchups"].where("stage = 2")
    )
    expected_df = predictor_drift(
        history.frame, history.features(candidates_df, entered_only=True)
    )
    joined_seasons = set()
    attach_sides = matchups.attach_sides

    def attach_sides_spy(pairs_df, team_features_df):
        joined_seasons.update(
            row.season for row in team_features_df.select("season").collect()
        )
        return attach_sides(pairs_df, team_features_df)

    monkeypatch.setattr(matchups, "attach_sides", attach_sides_spy)
    assert_rows_equal(compute_candidate_drift(history), collect_rows(expected_df))
    assert sorted(joined_seasons) == seasons
