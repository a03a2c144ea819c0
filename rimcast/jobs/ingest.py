"""Ingestion jobs for raw result lines, box score validation and published CSV snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.operators.quality import DUPLICATE_RULE, check_box_scores, profile_columns
from rimcast.operators.result_lines import accepted_games, parse_lines, rejected_lines
from rimcast.parallel import side_by_side
from rimcast.sources.csv_files import write_csv
from rimcast.sources.folders import materialize
from rimcast.sources.frames import union_by_name, store, write_tables
from rimcast.sources.published import read_published
from rimcast.sources.schemas import SCHEMAS
from rimcast.sources.tables import FREE_TEXT_TABLES, Tables

# Tables republished with every snapshot, and the full set of tables required for scoring.
REPUBLISHED_TABLES = ("regular_games", "conf_games", "tourney_entries")
SCORING_TABLES = (*REPUBLISHED_TABLES, "teams", "team_conferences")


def ingest_result_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse raw lines into ``<output>/games`` and ``<output>/quarantine``; return the games."""
    parsed = materialize(parse_lines(lines))
    store(rejected_lines(parsed), f"{output}/quarantine")
    return store(accepted_games(parsed), f"{output}/games")


def validate_box_scores(games: DataFrame, output: str) -> DataFrame:
    """Validate box scores and return one row per rule violation.

    Valid games are written to ``<output>/sound`` and invalid ones to ``<output>/quarantine``. A
    game that violates only the duplicate rule is treated as valid and deduplicated.
    """
    is_invalid = F.size(F.array_remove("broken_rules", DUPLICATE_RULE)) > 0
    checked_df = materialize(check_box_scores(games))
    valid_df = store(checked_df.where(~is_invalid), f"{output}/sound")
    quarantine_df = store(checked_df.where(is_invalid), f"{output}/quarantine")
    return union_by_name([valid_df, quarantine_df]).select(
        "game_id", F.explode("broken_rules").alias("rule"), "season"
    )


def import_files(
    spark: SparkSession,
    files: Mapping[str, Sequence[str]],
    header_mapping: Mapping[str, str],
    output: str,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Convert each table's CSV ``files`` to typed Parquet, making ``output`` a valid input folder.

    Each file is parsed using its own header, with ``header_mapping`` mapping header names to column
    names, and each row records its ``source_file``. All headers are validated before any previously
    imported table is overwritten. Returns the written tables.
    """
    if unknown_tables := sorted(set(files) - set(SCHEMAS)):
        raise ValueError(f"there is no table called {', '.join(unknown_tables)}")

    def read_table(name: str) -> tuple[str, DataFrame]:
        is_multiline = multiline or name in FREE_TEXT_TABLES
        df = read_published(
            spark, files[name], SCHEMAS[name], header_mapping, is_multiline
        )
        return f"{name}.parquet", df

    typed_tables = dict(side_by_side(spark, read_table, files))
    write_tables(typed_tables, output)
    return {
        name: spark.read.schema(df.schema).parquet(f"{output}/{table}")
        for name, (table, df) in zip(files, typed_tables.items(), strict=True)
    }


def publish_snapshots(tables: Tables, base_folder: str, updates_folder: str) -> None:
    """Export the scoring inputs to two CSV folders: the base snapshot and republished tables."""
    base = tables.base_snapshot()
    files = {f"{base_folder}/{name}.csv": base[name] for name in SCORING_TABLES}
    files |= {
        f"{updates_folder}/{name}.csv": tables[name] for name in REPUBLISHED_TABLES
    }
    side_by_side(
        tables.spark, lambda path: write_csv(files[path], path, lossless=True), files
    )


def build_load_report(
    tables: Tables, table_names: Sequence[str] = SCORING_TABLES
) -> DataFrame:
    """Report the source folder, row count, null count and text length per table and column."""
    return union_by_name(
        profile_columns(tables[name]).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.lit(PurePosixPath(tables.locate(name)[0]).parent.name).alias("source"),
            "row_count",
            "null_count",
            "text_length",
        )
        for name in table_names
    )
