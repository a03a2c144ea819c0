"""Queries that evaluate forecasts from external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimcast.operators import comparison, metrics, probabilities
from rimcast.operators.comparison import MODEL_SETTING
from rimcast.sources.tables import Tables

_PER_SEASON = [*MODEL_SETTING, "season"]


def _load_classified_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return comparison.classify_forecasts(tables["forecasts"], tables["tourney_games"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and setting."""
    return metrics.confusion_matrix(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, kappa and related metrics per model and setting (positive class: 0)."""
    return metrics.classification_metrics(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def accuracy_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each accuracy and test it against the majority-class baseline."""
    return metrics.accuracy_tests(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every threshold, per model and setting."""
    return probabilities.roc_curve(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC from both probabilities and predicted classes."""
    return probabilities.roc_auc(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's ROC AUC to within 0.005 using sketches."""
    return probabilities.approx_roc_auc(
        _load_classified_forecasts(spark, data_dir), _PER_SEASON
    )


def forecast_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score per model, setting and season."""
    return (
        _load_classified_forecasts(spark, data_dir)
        .groupBy(*_PER_SEASON)
        .agg(*probabilities.losses())
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast probabilities with observed win rates in ten bins."""
    return probabilities.calibration(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def bootstrap_brier_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores with bootstrap intervals to distinguish real differences from noise."""
    return probabilities.brier_interval(
        _load_classified_forecasts(spark, data_dir), MODEL_SETTING
    )


def resample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and kappa per model, setting and fold."""
    return comparison.resample_metrics(_load_classified_forecasts(spark, data_dir))


def tuning_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each setting's fold metrics and identify each model's most accurate setting."""
    return comparison.tuning_results(resample_metrics(spark, data_dir))


def top_settings_by_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top six settings by mean kappa."""
    top_settings = comparison.top_settings_by_kappa(resample_metrics(spark, data_dir))
    return top_settings.select(
        "model", "rank", "setting", "kappa_mean", "accuracy_mean"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fold metric distributions per model and select the top two by median accuracy."""
    return comparison.model_comparison(resample_metrics(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise and report which is correct when their predictions disagree."""
    return comparison.model_agreement(_load_classified_forecasts(spark, data_dir))
