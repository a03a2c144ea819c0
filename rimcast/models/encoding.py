"""Encode matchup predictors as numeric features for a classifier."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import flat_expressions, name_at
from rimcast.operators.ordering import number_rows
from rimcast.operators.predictors import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTOR_ARRAYS,
    numeric_values,
)

# Each level becomes a feature. A higher total cardinality indicates ID columns and is rejected.
MAX_LEVELS = 4000

_NUMERIC_EXPRESSIONS = flat_expressions(NUMERIC_COLUMNS, PREDICTOR_ARRAYS)


def predictor_of(feature: str) -> str:
    """The predictor behind a feature: ``first_conf_abbrev`` for ``first_conf_abbrev=sec``."""
    return feature.partition("=")[0]


def _unpivot_levels(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.unpivot(list(id_columns), list(CATEGORICAL_PREDICTORS), "column", "level")


@dataclass(frozen=True)
class FeatureEncoding:
    """The features of a model: numeric predictors, then indicators named ``<column>=<level>``.

    Each column's first level is dropped as the reference level, so unseen levels are encoded as it.
    """

    features: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoding:
        """Fit an encoding of all predictors, with the levels in ``df`` sorted in byte order."""
        return cls.fit_and_count(df)[0]

    @classmethod
    def fit_and_count(cls, df: DataFrame) -> tuple[FeatureEncoding, int]:
        """Fit an encoding and count the rows in a single pass."""
        return cls.fit_to_parts(df, [F.lit(True)])[0]

    @classmethod
    def fit_to_parts(
        cls, df: DataFrame, conditions: Sequence[Column]
    ) -> list[tuple[FeatureEncoding, int]]:
        """Compute ``fit_and_count`` for the rows matching each condition, in a single pass."""
        game_counts = F.array(
            *[F.count_if(F.col("_parts")[subset]) for subset in range(len(conditions))]
        )
        levels_df = _unpivot_levels(
            df.withColumn("_parts", F.array(*conditions)), "_parts"
        )
        counts_df = levels_df.groupBy("column", "level").agg(game_counts.alias("games"))
        level_rows = counts_df.orderBy("level").limit(MAX_LEVELS + 1).collect()
        if len(level_rows) > MAX_LEVELS:
            raise ValueError(
                f"more than {MAX_LEVELS} conference levels are too many to encode"
            )

        def fit_subset(subset: int) -> tuple[FeatureEncoding, int]:
            levels = {
                column: [
                    row.level
                    for row in level_rows
                    if row.column == column and row.games[subset]
                ]
                for column in CATEGORICAL_PREDICTORS
            }
            indicators = [
                f"{column}={level}" for column in levels for level in levels[column][1:]
            ]
            row_count = sum(row.games[subset] for row in level_rows) // len(
                CATEGORICAL_PREDICTORS
            )
            return cls([*NUMERIC_PREDICTORS, *indicators], levels), row_count

        return [*map(fit_subset, range(len(conditions)))]

    def restricted_to(self, features: Iterable[str]) -> FeatureEncoding:
        """Return a copy with only the given features, preserving the encoding's order."""
        selected = set(features)
        return replace(
            self, features=[name for name in self.features if name in selected]
        )

    def inputs(self) -> Column:
        """Return the feature values as an array of doubles, with nulls replaced by 0."""
        selected = set(self.features)
        numeric_exprs = [
            f"double({expr})"
            for name, expr in _NUMERIC_EXPRESSIONS.items()
            if name in selected
        ]
        # One coalesce per feature would make Spark generate a method too large to compile.
        imputed_expr = (
            f"transform(array({', '.join(numeric_exprs)}), own -> coalesce(own, 0D))"
        )
        arrays = [F.expr(imputed_expr) if numeric_exprs else F.array()]
        for column in CATEGORICAL_PREDICTORS:
            if levels := [
                level
                for level in self.levels[column]
                if f"{column}={level}" in selected
            ]:
                arrays.append(_one_hot_encode(column, levels))
        return F.concat(*arrays)


def _one_hot_encode(column: str, levels: list[str]) -> Column:
    """One-hot encode by slicing a constant zero array with a central 1, offset by level index."""
    count = len(levels)
    zeros = F.array_repeat(F.lit(0.0), len(levels))
    position = F.coalesce(
        F.array_position(F.lit(levels), F.col(column)), F.lit(0)
    ).cast("int")
    return F.slice(
        F.concat(zeros, F.array(F.lit(1.0)), zeros), count + 2 - position, count
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named features, using a map lookup for indicators."""
    terms = [
        f"{weights[name]!r}D * {expression}"
        for name, expression in _NUMERIC_EXPRESSIONS.items()
        if name in weights
    ]
    # Chaining the terms with + would make Spark generate a method too large to compile.
    total = F.expr(
        f"aggregate(array({', '.join(['0D', *terms])}), 0D, (a, b) -> a + b)"
    )
    for column in CATEGORICAL_PREDICTORS:
        if indicators := [name for name in weights if predictor_of(name) == column]:
            levels = F.lit([name.partition("=")[2] for name in indicators])
            weight_by_level = F.map_from_arrays(
                levels, F.lit([weights[name] for name in indicators])
            )
            total += F.coalesce(weight_by_level[F.col(column)], F.lit(0.0))
    return total


def design_matrix(df: DataFrame) -> DataFrame:
    """Return one row per game and nonzero feature. The number of levels is not limited."""
    numeric_df = (
        df.select("game_id", F.posexplode(numeric_values()).alias("position", "value"))
        .where(F.col("value") != 0)
        .select(
            "game_id",
            name_at(NUMERIC_PREDICTORS, F.col("position")).alias("feature"),
            "value",
        )
    )
    levels_df = _unpivot_levels(df, "game_id")
    # Safe to broadcast: there is only one row per categorical predictor.
    reference_df = F.broadcast(
        levels_df.groupBy("column").agg(F.min("level").alias("first_level"))
    )
    indicators_df = levels_df.join(reference_df, "column").where("level != first_level")
    return numeric_df.union(
        indicators_df.selectExpr("game_id", "concat(column, '=', level)", "1D")
    )


def category_codes(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add ``output_column``: each value's 1-based index among the distinct values in byte order."""
    levels_df = number_rows(
        df.select(column).dropna().distinct(), [column], output_column
    )
    return df.join(levels_df, column, "left").select(
        *df.columns, F.col(output_column).cast("int")
    )
