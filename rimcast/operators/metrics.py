"""Binary classification metrics, all derived from each group's four confusion matrix counts.

The input has a ``label`` and a ``prediction``, both 0 or 1, and any columns to group by.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.significance import binomial_tail, clopper_pearson, mcnemar

CLASSES = (0, 1)

# Probabilities below this are reported as 0.
ZERO_THRESHOLD = 1e-100

_TEST_COLUMNS = ["accuracy_lower", "accuracy_upper", "accuracy_p", "mcnemar_p"]


def predicted_class(probability: Column) -> Column:
    """Return 1 where the win probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def _cell_name(prediction: int, label: int) -> str:
    return f"predicted_{prediction}_was_{label}"


def _cell_count(prediction: int, label: int) -> Column:
    return F.col(_cell_name(prediction, label))


def _label_count(label: int) -> Column:
    return _cell_count(0, label) + _cell_count(1, label)


def _predicted_count(prediction: int) -> Column:
    return _cell_count(prediction, 0) + _cell_count(prediction, 1)


def _correct_count() -> Column:
    return _cell_count(0, 0) + _cell_count(1, 1)


def _kappa() -> Column:
    """Compute Cohen's kappa from counts: exactly 0 for a constant prediction, null if undefined."""

    def multiply(a: Column, b: Column) -> Column:
        return a.cast("double") * b

    determinant = multiply(_cell_count(0, 0), _cell_count(1, 1)) - multiply(
        _cell_count(0, 1), _cell_count(1, 0)
    )
    denominator = multiply(_predicted_count(0), _label_count(1)) + multiply(
        _predicted_count(1), _label_count(0)
    )
    return F.try_divide(2 * determinant, denominator)


def _cell_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_exprs = [
        F.expr(f"count_if(prediction = {prediction} AND label = {label})").alias(
            _cell_name(prediction, label)
        )
        for prediction in CLASSES
        for label in CLASSES
    ]
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("games"), *count_exprs
    )


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``games`` for each prediction and label, including zero counts."""
    cells = [
        F.struct(
            F.lit(prediction).alias("prediction"),
            F.lit(label).alias("label"),
            _cell_count(prediction, label).alias("games"),
        )
        for prediction in CLASSES
        for label in CLASSES
    ]
    return _cell_counts(predictions, group_cols).select(
        *group_cols, F.inline(F.array(*cells))
    )


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str], pos_label: int = 0
) -> DataFrame:
    """Compute accuracy, kappa and related metrics per group. A zero denominator yields null."""
    neg_label, games = 1 - pos_label, F.col("games")
    true_positives = _cell_count(pos_label, pos_label)
    true_negatives = _cell_count(neg_label, neg_label)
    sensitivity = F.try_divide(true_positives, _label_count(pos_label))
    specificity = F.try_divide(true_negatives, _label_count(neg_label))
    metrics = {
        "accuracy": F.try_divide(_correct_count(), games),
        "kappa": _kappa(),
        "no_information_rate": F.try_divide(
            F.greatest(*map(_label_count, CLASSES)), games
        ),
        "sensitivity": sensitivity,
        "specificity": specificity,
        "pos_pred_value": F.try_divide(true_positives, _predicted_count(pos_label)),
        "neg_pred_value": F.try_divide(true_negatives, _predicted_count(neg_label)),
        "prevalence": F.try_divide(_label_count(pos_label), games),
        "detection_rate": F.try_divide(true_positives, games),
        "detection_prevalence": F.try_divide(_predicted_count(pos_label), games),
        "balanced_accuracy": (sensitivity + specificity) / 2,
    }
    return (
        _cell_counts(predictions, group_cols)
        .withColumns(metrics)
        .select(*group_cols, "games", *metrics)
    )


def _significance_tests(
    games: pd.Series,
    correct: pd.Series,
    majority_counts: pd.Series,
    false_positives: pd.Series,
) -> pd.DataFrame:
    results = [
        (
            *clopper_pearson(k, n),
            binomial_tail(k, n, majority / n),
            mcnemar(fp, n - k - fp),
        )
        for n, k, majority, fp in zip(
            games, correct, majority_counts, false_positives, strict=True
        )
    ]
    results_pdf = pd.DataFrame(results, columns=_TEST_COLUMNS, dtype=float)
    return results_pdf.mask(results_pdf < ZERO_THRESHOLD, 0.0)


def accuracy_tests(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact 95% confidence interval for accuracy and two p-values per group.

    The p-values come from a binomial test against the no-information rate and McNemar's test.
    """
    significance_udf = F.pandas_udf(
        _significance_tests, ", ".join(f"{c} double" for c in _TEST_COLUMNS)
    )
    tests = significance_udf(
        "games",
        _correct_count(),
        F.greatest(*map(_label_count, CLASSES)),
        _cell_count(1, 0),
    )
    return (
        _cell_counts(predictions, group_cols)
        .select(
            *group_cols,
            "games",
            _correct_count().alias("correct"),
            tests.alias("tests"),
        )
        .select(*group_cols, "games", "correct", "tests.*")
    )
