"""Read and write CSV with a header and ``NA`` for null, with support for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rimcast.functions.columns import map_columns, quoted
from rimcast.sources.folders import claim_output_dir

NULL_TEXT = "NA"

# Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]

    def replace_matches(column: Column) -> Column:
        replaced = F.regexp_replace(column, pattern, replacement)
        return F.when(column.endswith(NULL_TEXT), replaced).otherwise(column)

    return map_columns(df, string_columns, replace_matches)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    lossless: bool = False,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as CSV to the directory ``path``, overwriting a previous run's output.

    Spark reads ``NA`` as null even when quoted, so ``lossless`` escapes literal ``NA`` strings with
    a backslash. That output is intended for ``read_csv``, not for other tools. ``single_file``
    coalesces to one partition and is only suitable for small exports; otherwise each file has at
    most ``ROWS_PER_FILE`` rows.
    """
    output_df = (
        _replace_in_string_columns(df, rf"\A\\*{NULL_TEXT}\z", r"\\$0")
        if lossless
        else df
    )
    if single_file:
        output_df = output_df.coalesce(1)
    writer = output_df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    writer = writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    writer.partitionBy(*partition_by).csv(
        claim_output_dir(df.sparkSession, path), mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = False,
    check_headers: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, matching columns by position.

    Without a schema, types are inferred from all rows. The read fails if a value cannot be parsed
    as its type, or if a file's header differs from the other files' or, with ``check_headers``,
    from the schema. ``multiline`` allows newlines in quoted values but makes files non-splittable.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    enforce_schema = schema is not None and not check_headers
    df = reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=enforce_schema
    )
    return _replace_in_string_columns(df, rf"\A\\(\\*{NULL_TEXT})\z", "$1")


def _normalize_header(name: str) -> str:
    return name.replace("_", "").lower()


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    defaults: Mapping[str, Column] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV, matching columns to ``schema`` by header name rather than position.

    Matching ignores case and underscores, and ``aliases`` maps alternative headers to column names.
    Extra columns are ignored. A missing column must have an entry in ``defaults``. The read fails
    unless all files in a directory have the same column order.
    """
    defaults = defaults or {}
    fields = {_normalize_header(field.name): field for field in schema}
    for alias, name in (aliases or {}).items():
        if name in schema.names:
            fields.setdefault(_normalize_header(alias), schema[name])

    headers = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if not headers:
        return read_csv(spark, path, schema)
    matched = {
        h: fields[_normalize_header(h)]
        for h in headers
        if _normalize_header(h) in fields
    }
    missing = [field.name for field in schema if field not in matched.values()]
    if missing_required := [name for name in missing if name not in defaults]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    file_schema = StructType(
        [
            StructField(h, matched[h].dataType if h in matched else StringType())
            for h in headers
        ]
    )
    df = read_csv(spark, path, file_schema, multiline=multiline, check_headers=True)
    renamed_df = df.select(
        [F.col(quoted(h)).alias(field.name) for h, field in matched.items()]
    )
    default_columns = {
        name: defaults[name].cast(schema[name].dataType) for name in missing
    }
    return renamed_df.withColumns(default_columns).select(*schema.names)
