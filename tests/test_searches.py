"""Tests for the predefined hyperparameter searches, using full resampling and small, fast models."""

from __future__ import annotations

import pandas as pd
import pytest

from rimcast.jobs.train import train_and_save
from rimcast.models.boosting import GradientBoosting
from rimcast.plans import modelling

BOOSTING = GradientBoosting([1, 3], [0.1], [2])


@pytest.mark.parametrize(
    ("search", "learner", "settings"),
    [
        (modelling.boosting_grid_search, BOOSTING, 2),
    ],
)
def test_search_reports_all_settings_and_selects_most_accurate(
    spark, history, medium_dir, monkeypatch, search, learner, settings
):
    monkeypatch.setattr(modelling, type(learner).__name__, lambda: learner)
    monkeypatch.setattr(modelling, "History", lambda tables: history)
    result_pdf = search(spark, medium_dir).toArrow().to_pandas()
    [best] = result_pdf[result_pdf.best].itertuples()
    assert len(result_pdf) == settings and result_pdf.notna().all(axis=None)
    assert best.accuracy_mean == result_pdf.accuracy_mean.max() > 0.6
    assert best.train_rows == history.train.size and best.accuracy_sd > 0
