"""Compare bounded-load consistent hashing with a sequential reference implementation."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimcast.llm import queries
from rimcast.llm.sharding import (
    assign_shards,
    shard_capacities,
    build_hash_ring,
    ring_position,
    write_shards,
)
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    write_test_tables,
    uses_python_workers,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_ring_assignment(positions, nodes, capacities):
    points = [point for point, _ in nodes]
    loads = [0] * len(capacities)
    assignments = []
    queue = [
        (key, bisect_left(points, position)) for position, key in sorted(positions)
    ]
    for key, node in queue:
        _, shard = nodes[node % len(nodes)]
        if loads[shard] < capacities[shard]:
            assignments.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            queue.append((key, node + 1))
    return assignments


def assert_balanced(sharded_df, num_shards):
    shard_slots = sorted(collect_rows(sharded_df.select("shard", "slot")))
    loads = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1


@pytest.mark.parametrize(
    ("keys", "shards", "nodes", "slack"),
    [(3001, 24, 256, 0), (500, 7, 2, 0.1), (5, 9, 1, 0)],
)
def test_shard_assignment_matches_reference(spark, keys, shards, nodes, slack):
    df = spark.range(keys)
    positions = collect_rows(df.select(ring_position("id"), "id"))
    expected = reference_ring_assignment(
        positions,
        build_hash_ring(spark, shards, nodes),
        shard_capacities(keys, shards, slack),
    )
    assert_rows_equal(
        assign_shards(df.repartition(5), "id", shards, nodes, slack), expected
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.1), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        assign_shards(spark.range(50_000), "id", n, slack=slack) for n in (24, 25)
    )
    assert before.join(after, ["id", "shard"], "anti").count() < most_moved * 50_000


def test_balances_hot_and_null_keys_and_preserves_conflicting_columns(spark):
    key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    df = with_conflicting_columns(spark.range(1000).select(key))
    sharded_df = assign_shards(df, "key", 24)
    assert sharded_df.columns == df.columns and sharded_df.count() == 1000
    assert_balanced(sharded_df, 24)


def test_manifest_covers_every_row_without_python_workers(spark, tmp_path):
    rows = with_edge_case_rows(["copy"] * 60)
    manifest = queries.shard_manifest(
        spark, write_test_tables(tmp_path, documents=rows)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(raw) + 8, zlib.crc32(raw), "rows", None) for doc_id, raw in encoded
    ]
    assert_rows_equal(manifest.drop("shard", "slot"), expected)
    assert_balanced(manifest, 24)
    assert not uses_python_workers(manifest)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), "id", 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(spark.range(0), "id", 24).collect() == []
