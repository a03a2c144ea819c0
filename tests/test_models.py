"""Tests for each model type on real features: fit quality, reproducibility and explainability."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from rimcast.jobs.train import LEARNERS, fit_untuned
from rimcast.models.boosting import GradientBoosting
from rimcast.models.mllib import DecisionTree
from rimcast.operators.matchups import parse_matchups
from rimcast.operators.predictors import NUMERIC_PREDICTORS
from rimcast.streaming.forecasts import build_scoring_writer
from tests.helpers import table

LEARNER_NAMES = [learner.name for learner in (*LEARNERS, DecisionTree)]


@pytest.fixture(scope="module")
def models(history):
    return fit_untuned([*LEARNERS, DecisionTree()], history.train)


def collect_inputs_and_labels(train):
    games = train.rows.toArrow().sort_by("game_id")
    return np.array(games["inputs"].to_pylist()), games["label"].to_numpy()


def fitted_probabilities(model, train):
    return (
        model.classifier.classify(train.rows)
        .toArrow()
        .sort_by("game_id")["pred"]
        .to_numpy()
    )


def depth(nodes, node=1):
    left_child = nodes[node]["low_child"]
    return (
        1 + max(depth(nodes, left_child), depth(nodes, left_child + 1))
        if left_child
        else 0
    )


def min_log_loss(inputs, labels):
    """Estimate a logistic model's minimum loss using damped Newton steps on an orthogonal basis."""
    basis, singular_values, _ = np.linalg.svd(
        np.c_[np.ones(len(labels)), inputs], full_matrices=False
    )
    basis, logits = basis[:, singular_values > 1e-11 * singular_values[0]], np.zeros(
        len(labels)
    )

    def loss(values):
        return np.logaddexp(0, (1 - 2 * labels) * values).mean()

    for _ in range(40):
        p = np.exp(-np.logaddexp(0, -logits))
        step = (
            basis
            @ np.linalg.lstsq(basis.T * (p * (1 - p)) @ basis, basis.T @ (labels - p))[
                0
            ]
        )
        logits = min((logits + step / 2**halvings for halvings in range(20)), key=loss)
    return loss(logits)


def test_default_boosting_model_uses_only_numeric_features_and_has_low_log_loss(
    history, models
):
    model = models[GradientBoosting.name]
    assert tuple(model.encoding.features) == NUMERIC_PREDICTORS
    leaves = model.classifier.table.to_pandas().dropna(subset=["value", "weight_sum"])
    assert leaves.tree.nunique() == 300
    assert np.allclose(leaves.value, 0.0025 * leaves.residual_sum / leaves.weight_sum)
    predictions_df = model.predict(history.test())
    assert (
        predictions_df.selectExpr("avg(-ln(if(label = 1, pred, 1 - pred)))").first()[0]
        < 0.58
    )


def test_boosting_grid_breaks_ties_by_fewer_trees_then_depth_then_shrinkage(history):
    param_maps = GradientBoosting().settings(history.train)
    grid = [
        (params["trees"], params["depth"], params["shrinkage"]) for params in param_maps
    ]
    assert len(set(grid)) == 18 and grid == sorted(grid)
