"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimcast.llm.tables import SCHEMAS
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu va wö xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nTHREE",
    "naïve café \U0001f600 日本語 Kelvin İstanbul\x00 end\u0085",
]

# Intermediate and output column names, used to test for collisions with input columns.
CONFLICTING_COLUMN_NAMES = """
    blob bucket cell component_id copy count decoded depth evidence family group ids kept length
    licences lot n_words node offset part position predicted rules score secrets set_id shard size
    slot start weight word row _id _blob _cell _found _identity _number _position _record _salt
""".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words, 12 per line."""
    word_list = words(num_words, seed)
    return "\n".join(
        " ".join(word_list[start : start + 12]) + "."
        for start in range(0, num_words, 12)
    )


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids from 0 and append edge cases, a very long text, a duplicate row and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(40_000, seed=-1)]))
    return [*rows, rows[0], (None, generate_text(60, seed=-2))]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.create_map(F.lit("made"), F.lit("up"))
        for name in CONFLICTING_COLUMN_NAMES
    }
    return df.withColumns({**extra_columns, "a.b": F.lit(None).cast("int")})


def write_test_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to Parquet, filling omitted trailing columns with nulls."""
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        marker in physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )


def assert_matches_query(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB query result on the columns the query returns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query)
    assert_rows_equal(df.select(expected.columns), expected.fetchall())


def connected_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
