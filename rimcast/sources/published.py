"""Read publisher-supplied CSV files with arbitrary file names, headers and column order."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rimcast.parallel import side_by_side
from rimcast.sources.csv_files import NULL_TEXT
from rimcast.sources.folders import read_first_line
from rimcast.sources.frames import union_by_name

SOURCE_FILE = "source_file"

_BYTE_ORDER_MARK = "\ufeff"


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)) for path in paths]


def _source_file() -> Column:
    # Escape literal plus signs in the path, which url_decode would turn into spaces.
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group files by header, reading only the first line of each."""
    file_uris = spark.read.text(
        _escape_glob_paths(paths), recursiveFileLookup=True
    ).inputFiles()
    files = sorted(map(unquote, file_uris))
    files_by_header = defaultdict(list)
    headers = side_by_side(spark, lambda file: read_first_line(spark, file), files)
    for file, header in zip(files, headers, strict=True):
        if header is not None:
            files_by_header[header].append(file)
    return files_by_header


def _cast_to_field_type(column: Column, field: StructField) -> Column:
    """Cast a raw column to its declared type, restoring empty strings that Spark read as null."""
    if field.dataType == StringType():
        return F.nullif(F.coalesce(column, F.lit("")), F.lit(NULL_TEXT))
    error_msg = F.format_string(
        "%s: %s cannot be '%s'", _source_file(), F.lit(field.name), column
    )
    value = F.coalesce(column.try_cast(field.dataType), F.raise_error(error_msg))
    return F.when(column != NULL_TEXT, value)


def read_published(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    aliases: Mapping[str, str],
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files or directories using each file's own header, and add ``source_file``.

    ``aliases`` maps alternative headers to column names. Extra columns and empty files are ignored.
    ``NA`` and empty numeric values become null; all other strings are preserved. A missing or
    duplicate schema column raises immediately, and a value that cannot be cast fails the read;
    both errors name the file. ``multiline`` allows newlines in quoted values but makes files
    non-splittable.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multiline, mode="FAILFAST"
    )

    def read_file_group(header: str, files: list[str]) -> DataFrame:
        [raw_names] = csv.reader([header.removeprefix(_BYTE_ORDER_MARK)])
        names = [aliases.get(raw_name, raw_name) for raw_name in raw_names]
        if invalid := [name for name in schema.names if names.count(name) != 1]:
            raise ValueError(
                f"{files[0]} lacks or repeats the columns {', '.join(invalid)}"
            )
        file_schema = ", ".join(f"cell_{index} string" for index in range(len(names)))
        columns = [
            _cast_to_field_type(F.col(f"cell_{names.index(field.name)}"), field)
            for field in schema
        ]
        df = reader.csv(_escape_glob_paths(files), schema=file_schema).select(
            *columns, _source_file()
        )
        return df.toDF(*schema.names, SOURCE_FILE)

    if not (files_by_header := _group_files_by_header(spark, paths)):
        return spark.createDataFrame([], schema).withColumn(SOURCE_FILE, F.lit(""))
    return union_by_name(
        read_file_group(header, files) for header, files in files_by_header.items()
    )
