"""Tests for work and resources shared across cross-validation folds, using synthetic games."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from rimcast.models.encoding import FeatureEncoding
from rimcast.operators.predictors import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from tests.planted import make_training_set

FIRST, SECOND = CATEGORICAL_PREDICTORS


def test_single_pass_computes_levels_and_row_count_per_training_split(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "c", "y"), (3, "c", "x")]
    df = spark.createDataFrame(rows, f"fold int, {FIRST} string, {SECOND} string")
    actual = FeatureEncoding.fit_to_parts(
        df, [F.col("fold") != fold for fold in (1, 2, 3)]
    )
    assert [
        (encoding.features[len(NUMERIC_PREDICTORS) :], size)
        for encoding, size in actual
    ] == [
        ([f"{FIRST}=c", f"{SECOND}=y"], 3),
        ([f"{FIRST}=c"], 2),
        ([f"{FIRST}=b", f"{FIRST}=c", f"{SECOND}=y"], 3),
    ]


def test_large_training_set_limits_concurrent_fits_to_two(spark):
    small_train = replace(make_training_set(spark), partition_bytes=2**25)
    assert (
        replace(small_train, size=10**10).fits_at_once()
        == 2
        < small_train.fits_at_once()
    )
