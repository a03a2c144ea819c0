"""Tests for evaluation metrics against hand-computed and brute-force results."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from rimcast.operators import metrics
from rimcast.operators.seeding import seed_baseline_fit
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal


def exact_binomial_tail(successes, trials, prob):
    prob = Fraction(prob)
    counts = range(successes, trials + 1)
    terms = (
        math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k) for k in counts
    )
    return float(sum(terms))


def outcomes(spark, **models):
    """Build (prediction, label) rows from per-model counts of (0, 0), (0, 1), (1, 0) and (1, 1)."""
    rows = [
        (model, *divmod(cell, 2))
        for model, counts in models.items()
        for cell, count in enumerate(counts)
        for _ in range(count)
    ]
    return create_small_df(spark, rows, "model string, prediction int, label int")


def make_forecasts_df(spark, **models):
    tables = [
        pa.table(
            {
                "model": [model] * len(y),
                "game_id": np.arange(len(y)),
                "label": y,
                "pred": p,
            }
        )
        for model, (y, p) in models.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def brute_force_auc(labels, pred):
    return (np.sign(pred[labels == 1, None] - pred[labels == 0]).mean() + 1) / 2


@pytest.mark.parametrize(("positive", "hit_rates"), [(0, (0.6, 0.8)), (1, (0.8, 0.6))])
def test_classification_metrics_for_known_confusion_matrix(spark, positive, hit_rates):
    metrics_df = metrics.classification_metrics(
        outcomes(spark, a=(30, 10, 20, 40)), [], positive
    )
    actual_df = metrics_df.select(
        "accuracy", "kappa", "balanced_accuracy", "sensitivity", "specificity"
    )
    assert_rows_equal(actual_df, [(0.7, 0.4, 0.7, *hit_rates)])


def test_accuracy_confidence_intervals_and_p_values_including_edge_cases(spark):
    cases_df = outcomes(
        spark,
        usual=(30, 10, 20, 40),
        perfect=(300, 0, 0, 300),
        hopeless=(0, 3, 3, 0),
        one_label=(0, 1, 0, 4),
    )
    by_model = {
        row.model: row for row in metrics.accuracy_tests(cases_df, ["model"]).collect()
    }
    typical = by_model["usual"]
    assert (typical.games, typical.correct) == (100, 70)
    assert exact_binomial_tail(70, 100, typical.accuracy_lower) == pytest.approx(0.025)
    assert exact_binomial_tail(71, 100, typical.accuracy_upper) == pytest.approx(0.975)
    assert typical.accuracy_p == pytest.approx(exact_binomial_tail(70, 100, 0.5))
    assert typical.mcnemar_p == pytest.approx(0.1003482, abs=1e-7)
    assert by_model["perfect"][3:] == (pytest.approx(0.025 ** (1 / 600)), 1, 0, None)
    assert by_model["hopeless"][3:] == (0, pytest.approx(1 - 0.025 ** (1 / 6)), 1, 1)
    assert by_model["one_label"].accuracy_p == 1


def test_seed_baseline_fit_is_optimal_or_null_when_no_optimum_exists(spark):
    rng = np.random.default_rng(5)
    seed_diffs = rng.integers(-15, 16, 500)
    solvable = {
        1: (
            seed_diffs,
            (rng.random(500) < 1 / (1 + np.exp(seed_diffs / 6))).astype(int),
        ),
        2: ([-1] * 200 + [0, 1] + [2] * 200, [0] * 200 + [1, 0] + [1] * 200),
        3: ([-2, -1, 1, 2, 2**31 - 1], [0, 1, 0, 1, 1]),
    }
    degenerate = {
        4: ([1, 2], [1, 1]),
        5: ([-1, 0, 0, 1], [0, 0, 1, 1]),
        6: ([3, 3], [0, 1]),
    }
    rows = [
        (season, int(seed_diff), int(label))
        for season, columns in (solvable | degenerate).items()
        for seed_diff, label in zip(*columns, strict=True)
    ]
    games_df = create_small_df(
        spark, [*rows, (7, None, 1)], "season int, diff_seed int, label int"
    )
    by_season = {row.season: row for row in seed_baseline_fit(games_df).collect()}

    assert set(by_season) == {*solvable, *degenerate}
    assert all(by_season[season][2:] == (None, None, None) for season in degenerate)
    for season, columns in solvable.items():
        (x, y), fit = np.array(columns, float), by_season[season]
        logits = fit.intercept + fit.slope * x
        residuals = y - np.exp(-np.logaddexp(0, -logits))
        assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-7)
        assert fit.log_loss == pytest.approx(
            np.logaddexp(0, (1 - 2 * y) * logits).mean()
        )
