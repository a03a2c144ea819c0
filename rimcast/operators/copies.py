"""Deduplicate wide tables, skipping the full-row comparison for rows with a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.sources.folders import materialize
from rimcast.sources.frames import with_hash_join_hint


def count_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``.

    Keys are counted first, so only rows with a duplicate key are grouped by all columns.
    Distinct rows with the same key are preserved, and null is treated as a regular key.
    """
    key_hash = F.xxhash64(key)
    counts = df.groupBy(key_hash.alias("_shared")).count()
    dup_keys = with_hash_join_hint(
        materialize(counts.where(F.col("count") > 1).select("_shared"))
    )
    is_dup_key = key_hash == F.col("_shared")
    unique = df.join(dup_keys, is_dup_key, "anti").withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    dup_groups = df.join(dup_keys, is_dup_key, "semi").groupBy(*df.columns)
    return unique.union(dup_groups.agg(F.count("*").alias("copies")))
