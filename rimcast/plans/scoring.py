"""Queries that score matchups and export the predicted probabilities to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimcast.jobs import audit, export, score
from rimcast.jobs.history import History
from rimcast.jobs.rescore import ForecastStore
from rimcast.jobs.train import fit_untuned
from rimcast.models.boosting import GradientBoosting
from rimcast.models.logistic import LogisticRegression
from rimcast.models.store import save_models
from rimcast.models.training import TrainingSet
from rimcast.operators.matchups import parse_matchups
from rimcast.sources.folders import new_work_dir
from rimcast.sources.tables import Tables

# Maps each probability column in the prediction report to its (model, setting).
REPORTED_FORECASTS = {"pred_a": ("amber", 1), "pred_b": ("birch", 1)}


def score_and_export_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two models on the base snapshot and run the scoring job with them."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "scoring")
    base_history = History(tables.base_snapshot())
    models = fit_untuned([GradientBoosting(), LogisticRegression()], base_history.train)
    save_models(spark, models, f"{work_dir}/models")
    return score.score_and_export(tables, f"{work_dir}/models", work_dir)


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored probabilities for upcoming matchups before and after all game corrections."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "rescoring")
    models = fit_untuned([LogisticRegression()], TrainingSet.of(History(tables).frame))
    save_models(spark, models, f"{work_dir}/models")
    forecast_store = ForecastStore(tables, f"{work_dir}/models", work_dir)
    forecast_store.create()
    forecast_store.correct(tables["game_corrections"])
    return forecast_store.read()


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each profile difference between training games and upcoming matchups."""
    return audit.compute_candidate_drift(History(Tables(spark, data_dir)))


def score_past_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all possible matchups in the 2014 to 2017 tournaments, training on earlier seasons."""
    work_dir = new_work_dir(spark, "past-tournaments")
    return score.score_past_tournaments(Tables(spark, data_dir), work_dir)


def bracket_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the upcoming brackets by advancing the logistic model's predicted winners."""
    return score.fill_brackets(Tables(spark, data_dir))


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest past-tournament submissions against the seed baseline on log loss and accuracy."""
    return audit.run_backtest(History(Tables(spark, data_dir)))


def orientation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how swapping team order changes the logistic model's prediction per candidate."""
    tables = Tables(spark, data_dir)
    history = History(tables)
    candidates = parse_matchups(tables["candidate_matchups"]).dropna()
    model = LogisticRegression().fit(history.train)
    return audit.compute_team_order_bias(model, candidates, history.sheets)


def export_submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV submission per external model and setting, then read the files back."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "submissions")
    export.write_forecast_submissions(
        tables["forecasts"], tables["tourney_games"], work_dir
    )
    return export.read_forecast_submissions(spark, work_dir)


def export_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a numbered CSV report of two external models' probabilities, with both team names."""
    tables = Tables(spark, data_dir)
    report = export.build_prediction_report(
        tables["forecasts"],
        tables["tourney_games"],
        tables["teams"],
        REPORTED_FORECASTS,
    )
    return export.write_report(report, ["id", "game_id"], new_work_dir(spark, "report"))
