"""Measure predictor drift between a model's training games and the matchups to be scored.

Both datasets are first counted in range buckets (the ``band`` column). The counts give the exact
CDF difference at each bucket boundary and an upper bound within each bucket. Only values in the
few buckets that could affect the result are then shuffled and sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions.columns import column_range, flat_expressions, name_at
from rimcast.operators.ordering import RANKING_DECIMALS, running_totals
from rimcast.operators.predictors import CATEGORICAL_PREDICTORS, PREDICTOR_ARRAYS
from rimcast.sources.folders import materialize
from rimcast.sources.frames import union_by_name

# First and last column in the range of predictors that hold team profile differences.
FIRST_DIFFERENCE = "diff_score_mean"
LAST_DIFFERENCE = "diff_net_takeaways"

# Maximum number of buckets per predictor, regardless of the number of matchups.
MAX_BUCKETS = 2**14


def _fast_round(value: Column) -> Column:
    """Round exactly like ``round``, skipping its slow decimal arithmetic for unambiguous values."""
    scaled = value * 10.0**RANKING_DECIMALS
    is_unambiguous = (F.abs(scaled) < 2.0**44) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    rounded = F.rint(scaled) / 10.0**RANKING_DECIMALS
    return F.when(is_unambiguous, rounded).otherwise(F.round(value, RANKING_DECIMALS))


def _predictor_stats(long_df: DataFrame) -> DataFrame:
    """Compute per-predictor counts, means and typical training magnitude (``usual_size``)."""
    return long_df.groupBy("place").agg(
        F.count("train").alias("train_count"),
        F.count("score").alias("score_count"),
        F.count_if(F.expr("NOT trains AND score IS NULL")).alias("score_missing"),
        F.avg("train").alias("train_mean"),
        F.avg("score").alias("score_mean"),
        F.exp(F.avg(F.log(F.abs("train")))).alias("usual_size"),
    )


def _assign_buckets(
    long_df: DataFrame, stats: DataFrame, num_predictors: int
) -> DataFrame:
    """Drop nulls, then add the rounded ``value`` and a bucket id ``band`` that is monotonic in it.

    Bucketing only affects performance. Differences cluster around zero, where the arctangent gives
    narrow buckets regardless of outliers. CDFs of similar samples differ by about 1 / sqrt(n), so
    bucket width shrinks at that rate. Bucket ids are interleaved across predictors, so ``band``
    alone can be the grouping and join key.
    """
    scales = stats.select(
        "place",
        F.least(F.greatest("usual_size", F.lit(1e-9)), F.lit(1e18)).alias("unit"),
        F.least(
            F.expr("sqrt(train_count + score_count)"), F.lit(MAX_BUCKETS / 4)
        ).alias("steps"),
    )
    # NaN sorts after all numbers, so it maps to an angle above the arctangent's range.
    angle = F.least(F.atan(F.col("value") / F.col("unit")), F.lit(2.0))
    # Safe to broadcast: one row per predictor.
    return (
        long_df.where("cell IS NOT NULL")
        .join(F.broadcast(scales), "place")
        .withColumn("value", _fast_round(F.col("cell")))
        .withColumn(
            "band", F.floor(angle * F.col("steps")) * num_predictors + F.col("place")
        )
    )


def _flag_candidate_buckets(buckets: DataFrame) -> DataFrame:
    """Flag buckets that may exceed the largest boundary CDF gap or hold the training min or max."""
    window = Window.partitionBy("place")
    running_window = window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)

    def cdf_bounds(column: str) -> list[Column]:
        cumulative = F.sum(column).over(running_window)
        total = F.sum(column).over(window)
        return [
            F.try_divide(count, total)
            for count in (cumulative - F.col(column), cumulative)
        ]

    names = "train_before", "train_after", "score_before", "score_after"
    cdfs = buckets.withColumns(
        dict(zip(names, cdf_bounds("trained") + cdf_bounds("scored"), strict=True))
    )
    max_boundary_gap = F.max(F.expr("abs(train_after - score_after)")).over(window)
    upper_bound = F.expr(
        "greatest(train_after - score_before, score_after - train_before)"
    )
    is_relevant = (upper_bound > max_boundary_gap) | F.expr(
        "train_before = 0 OR train_after = 1"
    )
    is_candidate = F.expr("trained > 0 AND scored > 0") & is_relevant
    return cdfs.select(*buckets.columns, is_candidate.alias("is_open"))


def _cdf_step_counts(bucketed_df: DataFrame, num_predictors: int) -> DataFrame:
    """Count training and scoring rows per ``value`` in candidate buckets, else per bucket."""

    def count_by(df: DataFrame, *keys: str) -> DataFrame:
        counts = F.count("train").alias("trained"), F.count("score").alias("scored")
        return (
            df.groupBy(*keys)
            .agg(*counts)
            .withColumn("place", F.pmod("band", num_predictors))
        )

    buckets = materialize(_flag_candidate_buckets(count_by(bucketed_df, "band")))
    # Safe to broadcast: at most MAX_BUCKETS keys per predictor.
    candidates = F.broadcast(buckets.where("is_open").select("band"))
    value_counts = count_by(
        bucketed_df.join(candidates, "band", "semi"), "band", "value"
    )
    return union_by_name([value_counts, buckets.where("NOT is_open").drop("is_open")])


def _drift_metrics(steps: DataFrame) -> DataFrame:
    """Compute the ``out_of_range`` count and Kolmogorov-Smirnov ``distance`` per predictor."""
    counts = {"train_seen": F.col("trained"), "score_seen": F.col("scored")}
    train_cdf, score_cdf = (F.try_divide(name, f"{name}_total") for name in counts)
    distance = F.max(F.abs(train_cdf - score_cdf))
    is_out_of_range = F.expr("trained = 0 AND train_seen IN (0, train_seen_total)")
    out_of_range_count = F.sum(F.when(is_out_of_range, F.col("scored")).otherwise(0))
    return (
        running_totals(steps, ["place"], ["band", "value"], counts)
        .groupBy("place")
        .agg(
            F.when(distance.isNotNull(), out_of_range_count).alias("out_of_range"),
            distance.alias("distance"),
        )
    )


def predictor_drift(
    training: DataFrame,
    scoring: DataFrame,
    first: str = FIRST_DIFFERENCE,
    last: str = LAST_DIFFERENCE,
) -> DataFrame:
    """Compute drift metrics for each training column from ``first`` to ``last``.

    Arrays are flattened into their named elements. Besides counts and means, the result has
    ``out_of_range``, the number of scoring values outside the training range, and ``distance``, the
    exact Kolmogorov-Smirnov statistic. Both use rounded values to ignore floating-point noise, and
    are null if either dataset has no values. Equal values are aggregated before the shuffle, and no
    single task holds all values of a predictor.
    """
    expressions = flat_expressions(training.columns, PREDICTOR_ARRAYS)
    names = column_range(list(expressions), first, last)
    if categorical := [name for name in names if name in CATEGORICAL_PREDICTORS]:
        raise ValueError(
            f"the range must hold only numbers, unlike {', '.join(categorical)}"
        )
    values = F.array(*[F.expr(expressions[name]).cast("double") for name in names])
    datasets = [
        matchups.select(values.alias("values"), F.lit(is_training).alias("trains"))
        for matchups, is_training in ((training, True), (scoring, False))
    ]

    # An all-null placeholder, in neither dataset, ensures a row per predictor even for empty input.
    nulls = F.array_repeat(F.lit(None).cast("double"), len(names))
    placeholder = training.sparkSession.range(1, numPartitions=1).select(
        nulls.alias("values")
    )
    long_df = (
        materialize(union_by_name([*datasets, placeholder]))
        .select("trains", F.posexplode("values").alias("place", "cell"))
        .selectExpr(
            "*", "if(trains, cell, NULL) AS train", "if(trains, NULL, cell) AS score"
        )
    )
    stats = materialize(_predictor_stats(long_df))
    drift = _drift_metrics(
        _cdf_step_counts(_assign_buckets(long_df, stats, len(names)), len(names))
    )
    return (
        stats.join(F.broadcast(drift), "place", "left")
        .select(
            name_at(names, F.col("place")).alias("predictor"),
            (F.col("place") + 1).alias("position"),
            "*",
        )
        .drop("place", "usual_size")
    )
