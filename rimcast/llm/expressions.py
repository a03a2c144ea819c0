"""Column expressions shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import quoted


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quoted(col_name)).cast("string"), F.lit(""))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    The struct is evaluated once per row, however many of its fields are selected or filtered on.
    """
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return (
        with_struct.drop(*field_names)
        .select("*", F.inline(F.array(temp_name)))
        .drop(temp_name)
    )
