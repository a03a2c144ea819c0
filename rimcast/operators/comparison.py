"""Compare models and their hyperparameter settings on held-out forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions.columns import prefix_columns
from rimcast.operators.matchups import labelled_games
from rimcast.operators.metrics import classification_metrics, predicted_class
from rimcast.operators.ordering import (
    QUARTILES,
    SUMMARY_COLUMNS,
    score_desc,
    top_n_per_group,
)

MODEL_SETTING = ["model", "setting"]
METRICS = ["accuracy", "kappa"]


def valid_probability() -> Column:
    """Return ``pred`` if it is in [0, 1], otherwise null."""
    return F.when(F.col("pred").between(0, 1), F.col("pred"))


def join_forecast_outcomes(forecasts: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Deduplicate forecasts and inner join them to played games, adding season, teams and label."""
    return forecasts.distinct().join(labelled_games(tourney_games), "game_id")


def classify_forecasts(forecasts: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Join forecasts with a valid probability to their outcomes and add the predicted class."""
    valid_forecasts = forecasts.where(F.col("pred").between(0, 1))
    return join_forecast_outcomes(valid_forecasts, tourney_games).withColumn(
        "prediction", predicted_class(F.col("pred"))
    )


def resample_metrics(outcomes: DataFrame, resample_column: str = "fold") -> DataFrame:
    """Compute accuracy and kappa per model, setting and resample (fold or bootstrap sample)."""
    group_keys = [*MODEL_SETTING, resample_column]
    return classification_metrics(outcomes, group_keys).select(
        *group_keys, "games", *METRICS
    )


def tuning_results(metrics_df: DataFrame) -> DataFrame:
    """Compute each setting's metric mean and stddev; flag each model's most accurate ``best``."""
    accuracy_window = Window.partitionBy("model").orderBy(
        score_desc("accuracy_mean"), "setting"
    )
    aggregates = [
        aggregate
        for metric in METRICS
        for aggregate in (
            F.avg(metric).alias(f"{metric}_mean"),
            F.stddev_samp(metric).alias(f"{metric}_sd"),
        )
    ]
    return (
        metrics_df.groupBy(*MODEL_SETTING)
        .agg(F.count("*").alias("folds"), *aggregates)
        .withColumn("best", F.row_number().over(accuracy_window) == 1)
    )


def best_settings(metrics_df: DataFrame) -> DataFrame:
    """Return the setting with the highest mean accuracy for each model."""
    return tuning_results(metrics_df).where("best").select(*MODEL_SETTING)


def top_settings_by_kappa(metrics_df: DataFrame, top_n: int = 6) -> DataFrame:
    """Return ranked tuning results for each model's ``top_n`` settings by mean kappa."""
    order_by = [score_desc("kappa_mean"), "setting"]
    return top_n_per_group(tuning_results(metrics_df), order_by, top_n, ["model"])


def model_comparison(
    metrics_df: DataFrame, top_n: int = 2, rank_by: str = "median"
) -> DataFrame:
    """Compute summary statistics of each model's metrics across the resamples of its best setting.

    Models are ranked by the ``rank_by`` statistic of their accuracy. Each group holds only one
    model's resamples, and each ranking window has one row per model.
    """
    summary = (
        metrics_df.join(best_settings(metrics_df), MODEL_SETTING)
        .unpivot(MODEL_SETTING, METRICS, "metric", "value")
        .groupBy("model", "metric", "setting")
        .agg(
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean"),
            F.max("value").alias("max_value"),
            F.count_if(F.col("value").isNull()).alias("missing"),
            *[
                F.percentile("value", quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ],
        )
    )
    accuracy = F.when(F.col("metric") == "accuracy", F.col(rank_by))
    rank_window = Window.partitionBy("metric").orderBy(score_desc("standing"), "model")
    return (
        summary.withColumn(
            "standing", F.max(accuracy).over(Window.partitionBy("model"))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("kept", F.col("rank") <= top_n)
        .select(
            "model", "metric", "setting", *SUMMARY_COLUMNS, "missing", "rank", "kept"
        )
    )


def model_agreement(outcomes: DataFrame) -> DataFrame:
    """Compute pairwise agreement between models, at their best settings, on shared games.

    Each game has one row per model, so the self-join's fan-out does not grow with the data.
    """
    predictions = outcomes.join(
        best_settings(resample_metrics(outcomes)), MODEL_SETTING
    ).select(
        "game_id",
        "model",
        "pred",
        (F.col("prediction") == F.col("label")).alias("right"),
    )
    a, b = (prefix_columns(predictions, prefix, ["game_id"]) for prefix in ("a_", "b_"))
    a_correct = F.col("a_right")
    b_correct = F.col("b_right")
    return (
        a.join(b, "game_id")
        .where("a_model < b_model")
        .groupBy(F.col("a_model").alias("model_a"), F.col("b_model").alias("model_b"))
        .agg(
            F.count("*").alias("shared_games"),
            F.count_if(a_correct == b_correct).alias("agreed"),
            F.count_if(a_correct & ~b_correct).alias("only_a_right"),
            F.count_if(b_correct & ~a_correct).alias("only_b_right"),
            F.avg(F.abs(F.col("a_pred") - F.col("b_pred"))).alias("mean_gap"),
        )
    )
