"""Blocked self-join within groups, for outputs that need one row per pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import prefix_columns

MEMBERS_PER_BLOCK = 512


def unordered_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each pair in a group once, as ``first_*`` and ``second_*`` with the lower key first.

    ``key_col`` must be unique within a group. Large groups are hashed into blocks and each pair
    of blocks gets its own join key, which spreads the work over many tasks and bounds the output
    of each. A group that fits in one block is joined without replication.
    """
    join_keys = [*group_cols, "first_block", "second_block"]
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / members_per_block).alias("blocks")
    )
    members_with_counts = members.join(block_counts, list(group_cols))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = members_with_counts.select(
            *members.columns,
            F.pmod(F.xxhash64(key_col), "blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return prefix_columns(replicated, f"{side}_", join_keys)

    # This join's output is much larger than its input, so set the partition count explicitly
    # instead of letting Spark derive it from the input size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        build_join_side("first", "second")
        .repartition(num_partitions, *join_keys)
        .join(build_join_side("second", "first"), join_keys)
        .where(F.col(f"first_{key_col}") < F.col(f"second_{key_col}"))
        .drop("first_block", "second_block")
    )
