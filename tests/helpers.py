"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rimcast.plans import sql
from rimcast.sources.schemas import RESULT_COLUMNS, SCHEMAS, STATS
from rimcast.streaming.feeds import run_available_now, read_parquet_stream

NOON = datetime(2012, 1, 15, 12)

# A box score that passes every validation rule, in STATS order.
WINNING_STATS = (70, 25, 50, 5, 15, 15, 20, 9, 21, 12, 10, 8, 3, 17)
LOSING_STATS = (60, 22, 55, 6, 20, 10, 16, 11, 19, 9, 14, 5, 2, 19)


def result(winner: int, loser: int, **overrides) -> dict:
    """Return the result columns of a valid game, with optional overrides."""
    return {
        "season": 2012,
        "day_num": 10,
        "w_team_id": winner,
        "l_team_id": loser,
        "winner_loc": "H",
        "num_ot": 0,
        **{
            f"w_{stat}": value for stat, value in zip(STATS, WINNING_STATS, strict=True)
        },
        **{f"l_{stat}": value for stat, value in zip(STATS, LOSING_STATS, strict=True)},
        **overrides,
    }


def make_game(game_id: int, winner: int, loser: int, **overrides) -> dict:
    metadata = {"game_id": game_id, "snapshot": 1, "reported_at": NOON}
    return metadata | result(winner, loser, **overrides)


def make_correction(
    correction_id: int, game_id: int, winner: int, loser: int, **overrides
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "game_id": game_id,
        "issued_at": NOON,
        "voided": False,
    }
    return metadata | result(winner, loser, **overrides)


def entry(
    team_id: int, code: str | None, season: int = 2012, league_id: int = 1
) -> dict:
    return dict(
        season=season,
        bracket_code=code,
        team_id=team_id,
        league_id=league_id,
        snapshot=1,
    )


def make_result_line(**overrides) -> str:
    """Format a valid game as a CSV result line, with optional field overrides."""
    fields = result(1, 2, **overrides)
    return ",".join(str(fields[name]) for name in RESULT_COLUMNS)


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema from mappings or sequences in column order."""
    columns = SCHEMAS[table_name].names
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_stream_input(
    input_dir: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write the rows as a new Parquet file in a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def run_with_restarts(
    spark: SparkSession,
    tmp_dir: Path,
    table_name: str,
    batches: Sequence[list],
    job: Callable,
) -> str:
    """Restart a streaming job for each batch and return its output directory.

    Every run but the last simulates a crash between writing output and committing the checkpoint.
    """
    input_dir = tmp_dir / "inbox"
    output_dir = tmp_dir / "job"
    for batch_id, rows in enumerate(batches):
        if batch_id:
            for commit_file in (output_dir / "checkpoint" / "commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
        write_stream_input(input_dir, table_name, rows)
        run_available_now(
            job(
                read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name]),
                str(output_dir),
            )
        )
    return str(output_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Sequence) -> list:
    scalars = [value for value in row if not isinstance(value, list)]
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in scalars]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def run_query(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(query)


def run_named_query(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    return run_query(sql.build_query(query_name), data_dir)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_named_query(query_name, data_dir)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
