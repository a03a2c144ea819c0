"""Helpers for selecting, renaming and flattening columns by name."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def columns_matching(names: Iterable[str], pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive match for the regex."""
    return [name for name in names if re.search(pattern, name, re.IGNORECASE)]


def column_range(names: Sequence[str], first: str, last: str) -> list[str]:
    """Return the names from ``first`` to ``last`` inclusive, reversed if ``last`` comes earlier."""
    start, end = names.index(first), names.index(last)
    return list(
        names[start : end + 1] if start <= end else reversed(names[end : start + 1])
    )


def common_suffixes(
    names: Sequence[str], first_prefix: str, second_prefix: str
) -> list[str]:
    """Return the column name suffixes that occur with both prefixes."""
    suffixes = [
        name.removeprefix(first_prefix)
        for name in names
        if name.startswith(first_prefix)
    ]
    return [suffix for suffix in suffixes if second_prefix + suffix in names]


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``keys``."""
    return df.toDF(*[name if name in keys else prefix + name for name in df.columns])


def flat_names(
    columns: Sequence[str], arrays: Mapping[str, Sequence[str]]
) -> tuple[str, ...]:
    """Return the column names, replacing each column in ``arrays`` with its element names."""
    return tuple(name for column in columns for name in arrays.get(column, (column,)))


def flat_expressions(
    columns: Sequence[str], arrays: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each name from ``flat_names`` to the SQL expression that selects its value."""
    expressions = {}
    for column in columns:
        if column in arrays:
            elements = enumerate(arrays[column])
            expressions.update(
                {name: f"{quoted(column)}[{index}]" for index, name in elements}
            )
        else:
            expressions[column] = quoted(column)
    return expressions


def flatten(df: DataFrame, arrays: Mapping[str, Sequence[str]]) -> DataFrame:
    """Expand each column in ``arrays`` into one column per element, preserving column order."""
    expressions = flat_expressions(df.columns, arrays)
    return df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]
    )


def flat_values(columns: Sequence[str], arrays: Mapping[str, Sequence[str]]) -> Column:
    """Concatenate the column values into one array of doubles, in ``flat_names`` order."""
    array_exprs = [
        quoted(name) if name in arrays else f"array({quoted(name)})" for name in columns
    ]
    return F.expr(
        f"concat({', '.join(f'CAST({expr} AS array<double>)' for expr in array_exprs)})"
    )


def count_nulls(columns: Sequence[str], arrays: Mapping[str, Sequence[str]]) -> Column:
    """Count the nulls in each row across the values named by ``flat_names``."""
    counts = [
        (
            f"{len(arrays[name])} - size(array_compact({quoted(name)}))"
            if name in arrays
            else f"int({quoted(name)} IS NULL)"
        )
        for name in columns
    ]
    return F.expr(" + ".join(counts))


def all_not_null(columns: Sequence[str], arrays: Mapping[str, Sequence[str]]) -> Column:
    """Check that ``count_nulls`` is 0, using one predicate per column to allow pushdown."""
    conditions = [
        (
            f"forall({quoted(name)}, element -> element IS NOT NULL)"
            if name in arrays
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in columns
    ]
    return F.expr(" AND ".join(conditions))


def name_at(names: Sequence[str], index: Column) -> Column:
    """Return the name at a zero-based index."""
    return F.lit(list(names))[index]


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with the result of applying ``transform`` to it."""
    return df.withColumns({name: transform(F.col(quoted(name))) for name in names})


def pushdown_barrier(*columns: Column | str) -> Column:
    """Pass the columns unchanged through a generator that blocks predicate pushdown on them.

    Use this for columns derived from many others: a pushed-down filter would duplicate their whole
    expression, and planning time would double with each aliased input it is pushed through.
    """
    return F.inline(F.array(F.struct(*columns)))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, treating null as false."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
