"""Helpers for creating, caching and writing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimcast.parallel import side_by_side
from rimcast.sources.folders import claim_output_dir

MOST_BROADCAST_KEYS = 2**21


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows.

    Converting through Arrow avoids the Python worker tasks that a plain list would need.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Add a hash join hint to materialized ``keys`` to avoid sorting the wide rows they filter.

    If the keys are small enough to broadcast, this also avoids shuffling those rows.
    """
    return keys.hint(
        "broadcast" if keys.count() <= MOST_BROADCAST_KEYS else "shuffle_hash"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to ``path`` as Parquet, overwriting the output of any previous run."""
    writer = rows.write.partitionBy(*partition_by)
    writer.parquet(claim_output_dir(rows.sparkSession, path), mode="overwrite")


def write_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write tables concurrently, each to a subdirectory of ``output_dir`` named after the table."""
    spark = next(iter(tables.values())).sparkSession
    side_by_side(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` with ``write_table`` and return a DataFrame that reads them back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
