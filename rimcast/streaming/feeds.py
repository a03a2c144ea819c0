"""Streaming file sources, append and upsert sinks, and table replay for backfills.

Each streaming job takes a stream and an output directory and returns an unstarted writer, so the
caller can run it continuously or with ``run_available_now``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rimcast.sources.frames import write_table
from rimcast.sources.keyed_table import KeyedTable
from rimcast.sources.tables import Tables

MAX_FILES_PER_TRIGGER = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir)


def replay_table(
    tables: Tables, name: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for backfills.

    A Parquet table with at least ``num_batches`` files is streamed in place. Any other table is
    first repartitioned and written to ``staging_dir`` with its rows unchanged.
    """
    spark, df, (input_dir, file_format) = (
        tables.spark,
        tables[name],
        tables.locate(name),
    )
    num_files = len(df.inputFiles())
    if file_format != "parquet" or num_files < num_batches:
        input_dir = staging_dir
        num_partitions = max(num_batches, df.rdd.getNumPartitions())
        df.repartition(num_partitions).write.parquet(input_dir)
        num_files = len(spark.read.schema(df.schema).parquet(input_dir).inputFiles())
    files_per_trigger = min(max(1, num_files // num_batches), MAX_FILES_PER_TRIGGER)
    return read_parquet_stream(spark, input_dir, df.schema, files_per_trigger)


def build_checkpointed_writer(
    stream_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Return a writer that checkpoints its progress and state to ``<output_dir>/checkpoint``."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def append_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> str:
    """Write a micro-batch to its own partition and return the path. A retry overwrites it."""
    partition_path = f"{table_path}/delivery={batch_id}"
    write_table(batch_df, partition_path)
    return partition_path


def build_upsert_writer(
    aggregates: DataFrame, table: KeyedTable, output_dir: str
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The batch was committed before a restart, but must still run to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch_id)

    return (
        build_checkpointed_writer(aggregates, output_dir)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
