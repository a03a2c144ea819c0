"""Assign rows to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a key maps to the next node clockwise. A shard
takes its own keys first, up to its capacity; the rest overflow clockwise, node by node, to the first
shard with spare capacity (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

All keys on the arc between two adjacent nodes share a probe sequence. Rows are therefore numbered
in ring order by a distributed sort, only one count per arc is collected to the driver, and shards
are assigned by a range join on the row number. Row-level processing uses only built-in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.columns import quoted
from rimcast.llm.expressions import typed_literal, unique_column_name
from rimcast.operators.ordering import number_rows

VIRTUAL_NODES = 256

_RING_SIZE = 2**62


def ring_position(*cols: Column | str) -> Column:
    """Hash a key or a shard's virtual node to a position on the ring."""
    return F.pmod(F.xxhash64(*cols), F.lit(_RING_SIZE))


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return sorted (position, shard) pairs. A shard's positions do not depend on other shards."""
    nodes = spark.range(num_shards).select(
        F.col("id").alias("shard"),
        F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("n"),
    )
    return sorted(
        map(tuple, nodes.select(ring_position("shard", "n"), "shard").collect())
    )


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's maximum row count. Without slack, these sum to exactly ``num_rows``."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_shard_ranges(
    arc_sizes: Sequence[int], owners: Sequence[int], capacities: Sequence[int]
) -> list[dict]:
    """Return row number ranges, each with its ``shard`` and the ``slot`` of its first row."""
    loads, allocations = [0] * len(capacities), []
    pending = dict(enumerate(pairwise(accumulate(arc_sizes, initial=1))))
    for hops in count():
        pending = {
            arc: (low, high) for arc, (low, high) in pending.items() if low < high
        }
        if not pending:
            return allocations
        for arc, (low, high) in pending.items():
            shard = owners[(arc + hops) % len(owners)]
            if num_rows := min(high - low, capacities[shard] - loads[shard]):
                allocations.append(
                    dict(low=low, high=low + num_rows, shard=shard, slot=loads[shard])
                )
                loads[shard] += num_rows
                pending[arc] = (low + num_rows, high)


def _range_join(
    df: DataFrame, value_col: str, ranges: list[dict], fields_ddl: str, range_col: str
) -> DataFrame:
    """Join each row to the range where ``low`` <= value < ``high``, added as ``range_col``.

    Uses an equi-join on fixed-width bins. The broadcast side has a few rows per virtual node.
    """
    bin_width = max((r["high"] for r in ranges), default=0) // max(len(ranges), 1) + 1
    bin_col = unique_column_name(df, "cell")
    range_array = typed_literal(
        ranges, f"array<struct<low: bigint, high: bigint, {fields_ddl}>>"
    )
    bins = F.expr(
        f"sequence({range_col}.low div {bin_width}, {range_col}.high div {bin_width})"
    )
    ranges_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(range_array).alias(range_col)
    )
    condition = F.expr(
        f"{value_col} div {bin_width} = {bin_col} AND {value_col} >= {range_col}.low AND {value_col} < {range_col}.high"
    )
    return df.join(
        F.broadcast(ranges_df.withColumn(bin_col, F.explode(bins))), condition
    ).drop(bin_col)


def assign_shards(
    df: DataFrame,
    key_col: str,
    num_shards: int,
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a consecutive, zero-based ``slot`` within each shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer keys overflow to other shards. No rows are dropped: rows with equal
    or null keys share a ring position and overflow like any others, in unspecified relative order.
    Assignment uses only the key, so identical texts are not colocated. Other columns pass through
    unchanged, existing ``shard`` and ``slot`` columns are replaced, and empty input gives an empty
    result.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    position_col, partition_col, row_num_col, range_col = (
        unique_column_name(df, prefix)
        for prefix in ("position", "origin", "number", "found")
    )
    # Also sort by input partition id so that a skewed key can span several range partitions.
    sort_keys = {
        position_col: ring_position(quoted(key_col)),
        partition_col: F.spark_partition_id(),
    }
    numbered = number_rows(df.withColumns(sort_keys), list(sort_keys), row_num_col)

    points, owners = zip(
        *build_hash_ring(df.sparkSession, num_shards, virtual_nodes), strict=True
    )
    arc_bounds = pairwise([0, *(point + 1 for point in points), _RING_SIZE])
    arcs = [
        dict(low=low, high=high, arc=arc) for arc, (low, high) in enumerate(arc_bounds)
    ]
    with_arcs = _range_join(
        numbered.select(position_col), position_col, arcs, "arc: int", range_col
    )
    arc_sizes = dict(with_arcs.groupBy(f"{range_col}.arc").count().collect())

    capacities = shard_capacities(sum(arc_sizes.values()), num_shards, slack)
    allocations = _allocate_shard_ranges(
        [arc_sizes.get(arc, 0) for arc in range(len(arcs))], owners, capacities
    )
    joined = _range_join(
        numbered, row_num_col, allocations, "shard: int, slot: bigint", range_col
    )
    slot = F.col(range_col)["slot"] + F.col(row_num_col) - F.col(range_col)["low"]
    assigned = joined.withColumns({"shard": F.col(range_col)["shard"], "slot": slot})
    return assigned.drop(position_col, partition_col, row_num_col, range_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
