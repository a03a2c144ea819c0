"""Quantile binning of features, computed once and shared by all trees and tuning trials."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.matrices import to_lists, to_matrix
from rimcast.functions.randomness import lot
from rimcast.models.training import TrainingSet
from rimcast.sources.folders import materialize

BINS = 32

# Splitting after the last bin sends every game to the low side.
NO_SPLIT = BINS - 1

DECIMALS = 9

# Each feature is range-partitioned. These set the target games and the sample size per range.
GAMES_PER_RANGE = 2**18
_SAMPLES_PER_RANGE = 32

_SORTED_RUNS_SCHEMA = "position bigint, range bigint, before bigint, games bigint, values binary, counts binary"
_BIN_STATS_SCHEMA = (
    "position bigint, bin bigint, values bigint, least double, greatest double"
)


def round_for_binning(value: Column) -> Column:
    """Round to nine decimals so that splits do not separate values by floating-point noise."""
    return F.rint(value * 10.0**DECIMALS) / 10.0**DECIMALS + 0.0


def _range_starts(df: DataFrame, num_features: int, num_rows: int) -> list[np.ndarray]:
    """Sample range boundaries for each feature. They only affect how the work is distributed."""
    if num_rows > GAMES_PER_RANGE:
        sample = (
            df.select("inputs")
            .sample(_SAMPLES_PER_RANGE / GAMES_PER_RANGE, 0)
            .toArrow()
        )
        if len(sample):
            sorted_sample = np.sort(
                to_matrix(sample["inputs"].combine_chunks()), axis=0
            )
            return [
                *map(np.unique, sorted_sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].T)
            ]
    return [np.empty(0)] * num_features


def _sorted_runs(
    range_starts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted distinct values, their counts and a rank offset per batch, feature and range."""
    for batch in filter(len, batches):
        inputs, runs = to_matrix(batch["inputs"]), []
        for feature_index, starts in enumerate(range_starts):
            column = (
                np.rint(inputs[:, feature_index] * 10.0**DECIMALS) / 10.0**DECIMALS
                + 0.0
            )
            values, counts = np.unique(column, return_counts=True)
            bounds = pairwise([0, *np.searchsorted(values, starts), len(values)])
            for range_id, (start, end) in enumerate(bounds):
                metadata = {
                    "position": feature_index,
                    "range": range_id,
                    "before": int(counts[:start].sum()),
                }
                payload = {
                    "values": values[start:end].tobytes(),
                    "counts": counts[start:end].tobytes(),
                }
                runs.append({**metadata, "games": len(batch), **payload})
        yield pa.RecordBatch.from_pylist(runs)


def _partial_bin_stats(pieces: pa.Table) -> pa.Table:
    """Compute per-bin stats for one range. A low-cardinality range returns one row per value."""
    values = np.frombuffer(b"".join(pieces["values"].to_pylist()))
    counts = np.frombuffer(b"".join(pieces["counts"].to_pylist()), np.int64)
    values, inverse = np.unique(values, return_inverse=True)
    counts = np.bincount(inverse, counts).astype(np.int64)
    rank_offset, num_games = (
        pieces[name].to_numpy().sum() for name in ("before", "games")
    )
    bins = (2 * (rank_offset + counts.cumsum()) - counts) * BINS // (2 * num_games)
    group_ids = bins if len(values) > BINS else np.arange(len(values))
    _, starts, sizes = np.unique(group_ids, return_index=True, return_counts=True)
    keys = {
        "position": np.full(len(starts), pieces["position"][0].as_py()),
        "bin": bins[starts],
    }
    bounds = {"least": values[starts], "greatest": values[starts + sizes - 1]}
    return pa.table({**keys, "values": sizes, **bounds})


def quantile_thresholds(
    df: DataFrame, num_features: int, num_rows: int | None = None
) -> np.ndarray:
    """Return the upper bin edges for each of the ``num_features`` elements of ``inputs``.

    Quantiles are exact over all rows, so they do not depend on partitioning. A low-cardinality
    feature gets one bin per value. Edges lie midway between adjacent values; unused edges are
    infinite. Values are shuffled as sorted arrays, keyed by feature and range. Pass ``num_rows``
    to avoid counting the rows.
    """
    range_starts = _range_starts(
        df, num_features, df.count() if num_rows is None else num_rows
    )
    bin_stats = (
        df.select("inputs")
        .mapInArrow(partial(_sorted_runs, range_starts), _SORTED_RUNS_SCHEMA)
        .groupBy("position", "range")
        .applyInArrow(_partial_bin_stats, _BIN_STATS_SCHEMA)
        .toArrow()
        .sort_by("least")
    )
    feature_indices, bins, distinct_counts, min_values, max_values = (
        column.to_numpy() for column in bin_stats.columns
    )
    thresholds = np.full((num_features, BINS), np.inf)
    for feature_index, edges in enumerate(thresholds):
        row_indices = np.flatnonzero(feature_indices == feature_index)
        is_edge = (np.diff(bins[row_indices]) > 0) | (
            distinct_counts[row_indices].sum() <= BINS
        )
        midpoints = midpoint_thresholds(
            max_values[row_indices][:-1], min_values[row_indices][1:]
        )[is_edge]
        edges[: len(midpoints)] = midpoints
    return thresholds


def midpoint_thresholds(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoints as thresholds, using ``lower`` where a midpoint rounds up to ``upper``."""
    midpoints = lower / 2 + upper / 2
    return np.where(midpoints < upper, midpoints, lower)


def assign_bins(inputs: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the bin index of every value in a games-by-features matrix."""
    return np.array([*map(np.searchsorted, thresholds, inputs.T)], np.int8).T


@dataclass(frozen=True)
class BinnedGames:
    """A training set binned to one byte per feature: ``lot``, ``label``, ``draws`` and ``bins``."""

    rows: DataFrame
    thresholds: np.ndarray
    partitions: int

    def is_flag(self) -> np.ndarray:
        """Return a mask of the features with at most two bins, such as conference indicators."""
        return np.isinf(self.thresholds[:, 1])

    @classmethod
    def of(cls, train: TrainingSet, seed: int, min_partitions: int = 1) -> BinnedGames:
        """Bin and materialize the games, coalescing partitions because binned rows are smaller."""
        thresholds = quantile_thresholds(
            train.rows, len(train.encoding.features), train.size
        )

        @F.arrow_udf("array<tinyint>")
        def bin_features(inputs: pa.Array) -> pa.Array:
            return to_lists(assign_bins(to_matrix(inputs), thresholds))

        # Per resample, allow for its draw counts plus one value per game for one or two fits.
        row_bytes = len(thresholds) + 20 * train.resamples
        required_partitions = math.ceil(train.size * row_bytes / train.partition_bytes)
        num_partitions = max(required_partitions, min_partitions)
        random_key = lot(seed, "trees", "game_id").alias("lot")
        bins = bin_features("inputs").alias("bins")
        binned_df = materialize(
            train.rows.select(random_key, "label", "draws", bins).coalesce(
                num_partitions
            )
        )
        return cls(binned_df, thresholds, binned_df.rdd.getNumPartitions())
