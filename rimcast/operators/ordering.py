"""Row numbers, running totals and exact quantiles over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.sources.folders import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ("min_value", "q1", "median", "mean", "q3", "max_value")

# Round computed scores to this precision when ranking so floating-point noise cannot break ties.
RANKING_DECIMALS = 9

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def score_desc(score: Column | str) -> Column:
    """Return a sort expression that orders by rounded score descending, with nulls last."""
    return F.round(score, RANKING_DECIMALS).desc_nulls_last()


def top_n_per_group(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def number_rows(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str = "row_num"
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers starting at 1.

    Rows are numbered within each sorted partition; only partition sizes are collected.
    """
    id_col = f"_{output_col}_place"
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _POSITION_BITS).cast("int")
    position = F.col(id_col).bitwiseAND(2**_POSITION_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.select((partition_offset + position).alias(output_col), "*").drop(
        id_col
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add each expression's running total as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned and each partition is offset by the preceding subtotals, so no task
    has to hold a whole group. The partitioned data is materialized because range boundaries are
    sampled and both downstream reads must see the same partitioning.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.struct(*group_cols, F.spark_partition_id().alias("_index"))
        )
    )
    subtotals = partitioned_df.groupBy("_range").agg(
        *[F.sum(expr).alias(name) for name, expr in value_exprs.items()]
    )
    group_window = Window.partitionBy(*[F.col("_range")[key] for key in group_cols])
    offset_window = group_window.orderBy("_range._index")
    offsets = subtotals.select(
        "_range",
        *[
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in value_exprs
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in value_exprs
        ],
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in value_exprs.items()
    }
    return partitioned_df.join(offsets, "_range").withColumns(sums).drop("_range")


def exact_summary(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute a column's counts, min, max, mean and exact interpolated quartiles per group.

    Unlike the ``percentile`` aggregate, this never buffers a group's distinct values in one task.
    """
    value, frequency = F.col(column), F.col("count")
    non_null_count = F.when(value.isNotNull(), frequency).otherwise(0)
    ranked = running_totals(
        df.groupBy(*group_cols, column).count(),
        group_cols,
        [column],
        {"seen": non_null_count},
    )

    def quantile(probability: float) -> Column:
        position = 1 + probability * (F.col("seen_total") - 1)
        lower = F.min(F.when(F.col("seen") >= F.floor(position), value))
        upper = F.min(F.when(F.col("seen") >= F.ceil(position), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    summary = ranked.groupBy(*group_cols).agg(
        F.sum(non_null_count).alias("value_count"),
        F.sum(frequency - non_null_count).alias("missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(F.sum(value * frequency), F.sum(non_null_count)).alias("mean"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
    )
    return summary.select(*group_cols, "value_count", "missing", *SUMMARY_COLUMNS)
