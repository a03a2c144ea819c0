"""Tests for one-hot encoding, using synthetic conferences."""

from __future__ import annotations

from rimcast.models.encoding import FeatureEncoding
from rimcast.operators.predictors import CATEGORICAL_PREDICTORS
from tests.helpers import final_plan


def test_one_hot_encoding_sets_only_matching_level_without_per_level_comparisons(spark):
    first, second = CATEGORICAL_PREDICTORS
    encoding = FeatureEncoding(
        [f"{first}={level}" for level in "bcd"], {first: list("abcd"), second: []}
    )
    games_df = spark.createDataFrame(
        [(level,) for level in (*"abcd", "new", None)], f"{first} string"
    )
    encoded_df = games_df.select(encoding.inputs())
    zeros = [0, 0, 0]
    one_hot = [[1, 0, 0], [0, 1, 0], [0, 0, 1]]
    assert [inputs for (inputs,) in encoded_df.collect()] == [
        zeros,
        *one_hot,
        zeros,
        zeros,
    ]
    assert "lambda" not in final_plan(encoded_df)
