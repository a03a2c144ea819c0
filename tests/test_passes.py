"""Tests for memory use, aggregation and disk use of training passes over synthetic games."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rimcast.models import boosting, passes
from rimcast.models.binning import BINS
from rimcast.models.passes import GAMES_PER_BLOCK, Blocks, fixed_size_blocks
from tests.planted import NUM_GAMES, make_training_set


@pytest.mark.parametrize("width", [1, 4, 5])
@pytest.mark.parametrize("games", [0, 100, 30_000])
def test_histograms_are_exact_with_and_without_feature_packing(games, width):
    rng = np.random.default_rng(3)
    sample_idx = np.arange(0, games, 2)
    bins = rng.integers(BINS, size=(width, games), dtype=np.int8)
    node_idx = rng.integers(4, size=len(sample_idx), dtype=np.uint8)
    stats = rng.integers(-99, 99, (3, len(sample_idx))) / 64
    expected = np.zeros((3, 4, width, BINS))
    for stat, feature in np.ndindex(3, width):
        np.add.at(
            expected[stat, :, feature],
            (node_idx, bins[feature, sample_idx]),
            stats[stat],
        )
    block = {"bins": bins, "pairs": boosting._pack_feature_pairs(bins)}
    assert np.array_equal(
        boosting._build_histograms(block, sample_idx, node_idx, 4, stats), expected
    )


def test_gc_freeze_is_called_only_once(monkeypatch):
    tracked, frozen = [None] * 100_000, []

    def freeze():
        frozen.append(len(tracked))
        del tracked[100:]

    monkeypatch.setattr(
        passes, "gc", SimpleNamespace(get_objects=lambda: tracked, freeze=freeze)
    )
    assert [passes._measure_block(len, {}) for _ in range(3)] == [
        0,
        0,
        0,
    ] and frozen == [100_000]


def test_single_boosting_fit_uses_idle_cores_without_changing_the_model(
    spark, monkeypatch
):
    train = replace(make_training_set(spark), partition_bytes=2**30)
    partition_counts = []

    def blocks_spy(df, make_blocks):
        partition_counts.append(df.rdd.getNumPartitions())
        return Blocks(df, make_blocks)

    monkeypatch.setattr(boosting, "Blocks", blocks_spy)
    learner = boosting.GradientBoosting(tree_counts=(2,))
    single_partition_trees = learner.fit(train).classifier.table
    monkeypatch.setattr(boosting, "_GAMES_PER_TASK", NUM_GAMES // 2)
    assert learner.fit(train).classifier.table == single_partition_trees
    assert partition_counts == [1, min(2, spark.sparkContext.defaultParallelism)]


def test_small_aggregation_skips_shuffle_and_produces_same_trees(spark, monkeypatch):
    train = make_training_set(spark)
    learner = boosting.GradientBoosting(tree_counts=(2,))
    with monkeypatch.context() as patch:
        patch.setattr(passes, "FETCHED_SUMS", 0)
        trees_with_shuffle = learner.fit(train).classifier.table
    monkeypatch.delattr(passes, "_added_up")
    assert learner.fit(train).classifier.table == trees_with_shuffle


def measure_max_block_size(spark, monkeypatch, learner):
    """Return the maximum number of games a worker holds in memory during a single-partition fit."""
    sizes = []

    def record_block_sizes(blocks):
        sizes.extend(blocks.total(lambda block: [len(block["label"])], np.maximum))
        return blocks

    monkeypatch.setattr(Blocks, "__enter__", record_block_sizes)
    learner.fit(make_training_set(spark, partitions=1))
    return max(sizes)


def test_fixed_size_blocks_preserve_rows_and_order_regardless_of_batching():
    batches = np.split(
        np.arange(2 * GAMES_PER_BLOCK + 7), [0, 5, GAMES_PER_BLOCK, GAMES_PER_BLOCK + 1]
    )
    blocks = [
        block["id"]
        for block in fixed_size_blocks(pa.record_batch({"id": ids}) for ids in batches)
    ]
    assert list(map(len, blocks)) == [GAMES_PER_BLOCK, GAMES_PER_BLOCK, 7]
    assert np.array_equal(np.concatenate(blocks), np.concatenate(batches))
