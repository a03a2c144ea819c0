"""Definitions, completeness checks and summary statistics for the 75 model predictors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import (
    pushdown_barrier,
    flat_names,
    flat_values,
    name_at,
    all_not_null,
    count_nulls,
)
from rimcast.operators.matchups import SIDES, attach_sides, feature_columns
from rimcast.operators.moments import compute_moments
from rimcast.operators.ordering import exact_summary, score_desc, top_n_per_group
from rimcast.operators.profiles import FEATURE_ARRAYS, FEATURE_COLUMNS
from rimcast.sources.frames import create_small_df

PREDICTOR_COLUMNS = (
    "first_conf_abbrev",
    "first_power_conf",
    "second_conf_abbrev",
    "second_power_conf",
    "diff_conf_wins",
    "first_seed",
    "second_seed",
    "diff_seed",
    *(f"diff_{column}" for column in FEATURE_COLUMNS),
)
PREDICTOR_ARRAYS = {
    f"diff_{column}": tuple(f"diff_{name}" for name in names)
    for column, names in FEATURE_ARRAYS.items()
}
CATEGORICAL_PREDICTORS = ("first_conf_abbrev", "second_conf_abbrev")
NUMERIC_COLUMNS = tuple(
    name for name in PREDICTOR_COLUMNS if name not in CATEGORICAL_PREDICTORS
)
NUMERIC_PREDICTORS = flat_names(NUMERIC_COLUMNS, PREDICTOR_ARRAYS)


def numeric_values() -> Column:
    """Return a matchup's 73 numeric predictors as one array, in ``NUMERIC_PREDICTORS`` order."""
    return flat_values(NUMERIC_COLUMNS, PREDICTOR_ARRAYS)


def null_predictors() -> Column:
    """Count a matchup's null predictors."""
    return count_nulls(PREDICTOR_COLUMNS, PREDICTOR_ARRAYS)


def is_complete() -> Column:
    """Return whether all of a matchup's predictors are non-null."""
    return all_not_null(PREDICTOR_COLUMNS, PREDICTOR_ARRAYS)


def model_frame(
    features: DataFrame, keep_cols: Sequence[str] = ("game_id", "label")
) -> DataFrame:
    """Select ``keep_cols`` followed by the predictors, dropping matchups with a null predictor."""
    return features.where(is_complete()).select(*keep_cols, *PREDICTOR_COLUMNS)


def incomplete_matchups(matchups: DataFrame, team_features: DataFrame) -> DataFrame:
    """Return matchups with missing predictors, flagging each reason that applies to either team."""

    def build_reason_flags(side: str) -> dict[str, Column]:
        has_profile = F.col(f"{side}_games").isNotNull()
        return {
            "no_seed": F.col(f"{side}_seed").isNull(),
            "no_profile": ~has_profile,
            "no_conference": has_profile & F.col(f"{side}_conf_abbrev").isNull(),
            "no_stats": has_profile & (F.col(f"{side}_null_features") > 0),
        }

    first_flags, second_flags = map(build_reason_flags, SIDES)
    with_null_counts = team_features.withColumn(
        "null_features", count_nulls(FEATURE_COLUMNS, FEATURE_ARRAYS)
    )
    return (
        attach_sides(matchups, with_null_counts)
        .withColumns(
            {
                reason: first_flags[reason] | second_flags[reason]
                for reason in first_flags
            }
        )
        .select(*matchups.columns, *feature_columns(), *first_flags)
        .select(
            *matchups.columns,
            pushdown_barrier(null_predictors().alias("null_predictors")),
            *first_flags,
        )
        .where(" OR ".join(first_flags))
    )


def _explode_predictors(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per matchup and numeric predictor; names are added after aggregation."""
    return features.select(
        *keep_cols, F.posexplode(numeric_values()).alias("position", "value")
    )


def _predictor_name() -> Column:
    return name_at(NUMERIC_PREDICTORS, F.col("position"))


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def numeric_matrix(features: DataFrame) -> DataFrame:
    """Return each game's numeric predictors, raw and standardised; constant ones scale to 0."""
    exploded = _explode_predictors(features, "game_id")
    moments = exploded.groupBy("position").agg(
        F.avg("value").alias("mean"),
        F.when(_varies("value"), F.stddev_samp("value")).alias("deviation"),
    )
    scaled = F.try_divide(F.col("value") - F.col("mean"), F.col("deviation"))
    # Safe to broadcast: there is only one row per numeric predictor.
    return exploded.join(F.broadcast(moments), "position").select(
        "game_id",
        _predictor_name().alias("feature"),
        "value",
        F.coalesce(scaled, F.lit(0.0)).alias("scaled"),
    )


def predictor_summary(features: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles of each numeric predictor per label."""
    summary = exact_summary(
        _explode_predictors(features, "label"), ["label", "position"], "value"
    )
    return summary.withColumn("position", _predictor_name()).withColumnRenamed(
        "position", "predictor"
    )


def label_correlations(features: DataFrame, top_n: int = 40) -> DataFrame:
    """Return the ``top_n`` numeric predictors by absolute correlation with the label."""
    stddev_product = F.stddev_pop("value") * F.stddev_pop("label")
    correlations = (
        _explode_predictors(features, "label")
        .groupBy("position")
        .agg(
            F.try_divide(F.covar_pop("value", "label"), stddev_product).alias(
                "correlation"
            ),
            (_varies("value") & _varies("label")).alias("defined"),
        )
        .where("defined")
        .withColumn("predictor", _predictor_name())
    )
    ranked = top_n_per_group(
        correlations, [score_desc(F.abs("correlation")), "predictor"], top_n
    )
    return ranked.select("rank", "predictor", "correlation")


def predictor_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric predictors; null if either is constant.

    Each task accumulates one 73 x 73 Gram matrix, which avoids exploding rows into pairs.
    """
    vectors = features.select(numeric_values().alias("values"))
    moments = compute_moments(vectors, "values", len(NUMERIC_PREDICTORS))
    matrix = moments.correlation()
    sorted_predictors = sorted(
        (name, index) for index, name in enumerate(NUMERIC_PREDICTORS)
    )
    return create_small_df(
        features.sparkSession,
        [
            (a, b, moments.rows, None if np.isnan(matrix[i, j]) else matrix[i, j])
            for (a, i), (b, j) in combinations(sorted_predictors, 2)
        ],
        "predictor_a string, predictor_b string, row_count bigint, correlation double",
    )
