"""Exact stratified splits and folds, and bootstrap samples, all deterministic by row key."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rimcast.functions.matrices import to_lists
from rimcast.functions.randomness import bootstrap_count, lot
from rimcast.operators.ordering import number_rows

SEED = 85
TRAIN_SHARE = 0.7
FOLDS = 10
BOOTSTRAP_SAMPLES = 25

# Row hashes are counted in 2^16 equal-width ranges; only ranges containing a boundary are sorted.
_RANGE_BITS = 16

# The exact bootstrap bisects index ranges until each has at most this many rows.
_ROWS_PER_DRAW = 512


def _stratum_boundaries(
    hashed_df: DataFrame, fractions: Sequence[Fraction]
) -> list[Row]:
    """Find the hash (``lot``) at rank ceil(fraction * n) of each label's n rows, per fraction."""
    bucketed_df = hashed_df.withColumn("range", F.shiftright("lot", 64 - _RANGE_BITS))
    label_window = Window.partitionBy("label")
    ranks_sql = ", ".join(
        f"(n * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
        for fraction in fractions
    )
    boundary_ranges = (
        bucketed_df.groupBy("label", "range")
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(label_window),
                "before": F.sum("count").over(label_window.orderBy("range"))
                - F.col("count"),
            }
        )
        .selectExpr("*", f"posexplode(array({ranks_sql})) AS (boundary, place)")
        .where("place > before AND place <= before + count")
    )
    boundary_window = Window.partitionBy("label", "boundary").orderBy("lot")
    # Safe to broadcast and collect: both have only one row per label and fraction.
    return (
        bucketed_df.join(F.broadcast(boundary_ranges), ["label", "range"])
        .withColumn("own_place", F.col("before") + F.row_number().over(boundary_window))
        .where("own_place = place")
        .select("label", "lot")
        .collect()
    )


def _stratified_bucket(
    df: DataFrame, fractions: Sequence[Fraction], row_hash: Column
) -> Column:
    """Return a 0-based bucket index that splits each label's hash-ordered rows at ``fractions``.

    Only the boundary hashes are computed. The returned expression compares each row's hash with
    them, so the rows themselves are neither sorted nor shuffled.
    """
    boundaries = _stratum_boundaries(
        df.select("label", row_hash.alias("lot")), fractions
    )
    bucket_exprs = []
    for label in {boundary.label for boundary in boundaries}:
        above_boundary = [
            (row_hash > b.lot).cast("int") for b in boundaries if b.label == label
        ]
        bucket_exprs.append(F.when(F.col("label") == label, sum(above_boundary)))
    return F.coalesce(*bucket_exprs, F.lit(0))


def stratified_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key_col: str = "game_id",
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test', stratified by label.

    Exactly ceil(train_fraction * n) of each label's n rows are assigned to 'train'.
    """
    if not 0 < train_fraction <= 1:
        raise ValueError("the train share must be above 0 and at most 1")
    exact_fraction = Fraction(train_fraction).limit_denominator(10_000)
    bucket = _stratified_bucket(df, [exact_fraction], lot(seed, "split", key_col))
    return df.withColumn("split", F.when(bucket == 0, "train").otherwise("test"))


def fold_number(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED, key_col: str = "game_id"
) -> Column:
    """Return each row's 1-based fold number; within a label, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    fractions = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    return _stratified_bucket(df, fractions, lot(seed, "fold", key_col)) + 1


def bootstrap_resamples(
    df: DataFrame,
    num_resamples: int = BOOTSTRAP_SAMPLES,
    seed: int = SEED,
    key_col: str = "game_id",
) -> DataFrame:
    """Replicate each row per ``resample``, with its ``draws`` count and a ``held_out`` flag."""
    return (
        df.withColumn("_lot", lot(seed, "bootstrap", key_col))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("draws", bootstrap_count(F.col("_lot"), F.col("resample")))
        .withColumn("held_out", F.col("draws") == 0)
        .drop("_lot")
    )


def bootstrap_draws(
    num_resamples: int = BOOTSTRAP_SAMPLES, seed: int = SEED, key_col: str = "game_id"
) -> Column:
    """Return a row's ``bootstrap_resamples`` draw counts as an array, without exploding rows."""
    row_hash = lot(seed, "bootstrap", key_col)
    resamples = F.sequence(F.lit(1), F.lit(num_resamples))
    return F.transform(resamples, lambda resample: bootstrap_count(row_hash, resample))


def multinomial_draws(
    positions: np.ndarray, num_rows: int, num_resamples: int, seed: int
) -> np.ndarray:
    """Return the draw counts of the rows at ``positions`` in each bootstrap resample.

    Each resample makes exactly ``num_rows`` draws from ``num_rows`` rows. A range's draws are split
    between its halves by a binomial sample seeded with the range's bounds, so every task computes
    the same counts while visiting only the ranges that contain its own rows.
    """
    draws = np.empty((len(positions), num_resamples), np.int32)
    stack = [(0, num_rows, np.full(num_resamples, num_rows), np.arange(len(positions)))]
    while stack:
        low, high, totals, indices = stack.pop()
        rng = np.random.default_rng([seed, low, high])
        mid = (low + high) // 2
        if high - low <= _ROWS_PER_DRAW:
            counts = rng.multinomial(totals, np.full(high - low, 1 / (high - low)))
            draws[indices] = counts.T[positions[indices] - low]
            continue
        left_totals = rng.binomial(totals, (mid - low) / (high - low))
        halves = [
            (low, mid, left_totals, indices[positions[indices] < mid]),
            (mid, high, totals - left_totals, indices[positions[indices] >= mid]),
        ]
        stack += [half for half in halves if len(half[-1])]
    return draws


def exact_bootstrap(
    df: DataFrame,
    num_resamples: int = BOOTSTRAP_SAMPLES,
    seed: int = SEED,
    key_col: str = "game_id",
) -> DataFrame:
    """Add a ``draws`` array for resamples that each draw exactly n of the n rows with replacement.

    Unlike ``bootstrap_draws``, this requires a global sort by a hash of the row key.
    """
    numbered_df = number_rows(df, [lot(seed, "exact bootstrap", key_col)], "_place")
    num_rows = numbered_df.count()

    @F.arrow_udf("array<int>")
    def compute_draws(row_numbers: pa.Array) -> pa.Array:
        return to_lists(
            multinomial_draws(row_numbers.to_numpy() - 1, num_rows, num_resamples, seed)
        )

    return numbered_df.withColumn("draws", compute_draws("_place")).drop("_place")
