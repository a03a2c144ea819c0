"""Read raw result files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimcast.sources.folders import materialize


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as rows of ``line_id``, ``file_name``, ``line_no`` and ``line``.

    Large files are split into blocks that are read in parallel. IDs are consecutive within a block,
    so each line number is derived from the line's ID and the line counts of the preceding blocks.
    """
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    lines = materialize(
        reader.text(paths).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(
            "file_name", "block", (cumulative_lines - F.col("last_id")).alias("shift")
        )
    )
    line_no = (F.col("line_id") + F.col("shift")).cast("int").alias("line_no")
    lines_with_offsets = lines.join(block_offsets, ["file_name", "block"])
    return lines_with_offsets.select("line_id", "file_name", line_no, "line")
