"""Tests for row numbers, running totals, quantiles and pairs when a group spans many partitions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimcast.operators.ordering import exact_summary, number_rows, running_totals
from rimcast.operators.pairs import unordered_pairs
from tests.helpers import assert_rows_equal, configured, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_rows_are_numbered_in_byte_order_without_gaps(spark, count):
    df = spark.range(count, numPartitions=5).selectExpr(
        "string(id * 7919 % 3001) AS text"
    )
    expected = enumerate(sorted(str(i * 7919 % 3001) for i in range(count)), start=1)
    assert_rows_equal(number_rows(df, ["text"]), expected)


def test_running_totals_span_partitions_and_preserve_null_group(spark):
    df = spark.range(900).selectExpr("if(id < 850, 'hot', NULL) AS kind", "id")
    totals_df = running_totals(df, ["kind"], [F.desc("id")], {"so_far": F.col("id")})
    groups = {"hot": range(850), None: range(850, 900)}
    assert_rows_equal(
        totals_df,
        [
            (kind, i, sum(range(i, ids.stop)), sum(ids))
            for kind, ids in groups.items()
            for i in ids
        ],
    )


def test_quartiles_are_exact_and_interpolated(spark):
    samples = {
        "many": np.random.default_rng(0)
        .integers(-300, 300, 1002)
        .astype(float)
        .tolist(),
        "two": [1.0, 4.0],
        "one": [7.0],
    }
    rows = [
        (kind, value) for kind, values in samples.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("none", None)], "kind string, value double")
    expected = [("none", 0, 1, *[None] * 6)]
    for kind, values in samples.items():
        minimum, q1, median, q3, maximum = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (kind, len(values), 1, minimum, q1, median, np.mean(values), q3, maximum)
        )
    assert_rows_equal(exact_summary(df, ["kind"], "value"), expected)


def test_large_group_yields_each_pair_once_across_many_partitions(spark):
    members_df = spark.range(123).selectExpr(
        "greatest(id div 2, 59) AS club", "id AS member"
    )
    pairs_df = unordered_pairs(members_df, ["club"], "member", members_per_block=10)
    actual = collect_rows(
        pairs_df.select("first_member", "second_member", F.spark_partition_id())
    )
    assert sorted(pair[:2] for pair in actual) == [
        *combinations(range(120), 2),
        (120, 121),
    ]
    assert np.bincount([pair[2] for pair in actual]).max() < len(actual) / 4
