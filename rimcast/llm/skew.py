"""Skew-resistant joins and pair generation for data where one key holds a large share of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rimcast.llm.expressions import typed_literal, unique_column_name

# A key with more rows than this is hot. This is also the target number of rows per salt.
HOT_KEY_MIN_ROWS = 128

# Size of the top-k sketch used to detect hot keys. It finds every key with at least 0.2% of the
# rows; milder skew is left to adaptive query execution.
_SKETCH_KEYS = 1024


def _find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its approximate row count, in one pass without a shuffle."""
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(_SKETCH_KEYS), F.lit(_SKETCH_KEYS)
    )
    return {
        item: count
        for item, count in df.agg(sketch).first()[0]
        if count > HOT_KEY_MIN_ROWS
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one or a few rows per key, salting the hot keys.

    The salt is derived from the source partition ID, so it is stable across task retries. Lookup
    rows are replicated for each salt. Detecting hot keys takes an extra pass over ``df``, or over
    ``keys_of`` if given, which should hold the same keys and be cheaper to scan.
    """
    key_hash = F.xxhash64(F.col(key).cast(dict(df.dtypes)[key]))
    if not (hot_keys := _find_hot_keys(keys_of or df, key_hash)):
        return df.join(lookup_df, key, how)
    salt_col = unique_column_name(df, "salt")
    num_partitions = _num_shuffle_partitions(df)
    salt_counts = [
        min(math.ceil(count / HOT_KEY_MIN_ROWS), num_partitions)
        for count in hot_keys.values()
    ]
    salt_count_map = F.map_from_arrays(
        typed_literal(list(hot_keys), "array<bigint>"),
        typed_literal(salt_counts, "array<int>"),
    )
    num_salts = F.when(key_hash.isin(*hot_keys), salt_count_map[key_hash]).otherwise(1)
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def group_evenly(
    df: DataFrame, group_col: str, tasks: int | None = None
) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to tasks round-robin.

    Hash partitioning would put several of these large groups in one task and leave others idle.
    """
    tasks = tasks or _num_shuffle_partitions(df)
    assigned_df = df.withColumn("task", (F.col(group_col) % tasks).cast("int"))
    return assigned_df.repartitionById(tasks, "task").groupBy(group_col, "task")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_stats(members_df: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` family and the member counts ``inside`` and ``outside`` it.

    A member with a null ``family`` belongs to no family and counts as outside.
    """
    family_counts_df = members_df.groupBy("bucket", "family").count()
    family_size = F.when(F.col("family").isNotNull(), F.col("count")).otherwise(0)
    return family_counts_df.groupBy("bucket").agg(
        F.max_by("family", family_size).alias("largest"),
        F.max(family_size).alias("inside"),
        (F.sum("count") - F.max(family_size)).alias("outside"),
    )


def assign_tiles(members_df: DataFrame, part_size: int) -> DataFrame:
    """Assign members (``node``, ``family``), joined to their bucket stats, to bounded-size tiles.

    Each bucket is split into parts of about ``part_size`` members. A ``tile`` holds two parts, or
    one if it is ``diagonal``. Two members of a tile form a pair if it is diagonal or their ``part``
    differs. Members of different families are paired exactly once. Parts of the largest family are
    never paired with each other, so a huge family is only compared with the rest of its bucket. A
    bucket with null stats is a single tile.
    """
    outside, inside, part, other = map(F.col, ("outside", "inside", "part", "other"))
    is_large = outside + inside > part_size
    outer_parts = F.coalesce(F.ceil(outside / part_size), F.lit(1))
    inner_parts = F.when(is_large, F.ceil(inside / part_size)).otherwise(0)
    node_hash = F.xxhash64("node")
    part_id = F.when(
        is_large & (F.col("family") == F.col("largest")),
        outer_parts + F.pmod(node_hash, inner_parts),
    ).otherwise(F.pmod(node_hash, outer_parts))
    num_paired_parts = outer_parts + F.when(part < outer_parts, inner_parts).otherwise(
        0
    )
    tile_id = F.greatest(part, other) * outer_parts + F.least(part, other)
    return (
        members_df.where(outer_parts > 0)
        .withColumn("part", part_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_parts - 1)))
        .withColumns({"tile": tile_id, "diagonal": part == other})
        .drop("largest", "inside", "outside", "other")
    )
