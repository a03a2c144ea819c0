"""Export predicted probabilities to CSV as submissions and row-numbered reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.parsing import matchup_id
from rimcast.operators.comparison import join_forecast_outcomes, valid_probability
from rimcast.operators.matchups import SIDES, labelled_games
from rimcast.operators.ordering import number_rows
from rimcast.operators.profiles import with_team_name
from rimcast.sources.csv_files import read_csv, write_csv

# Column headers of a submission file.
ID_HEADING, PRED_HEADING = "ID", "Pred"


def write_submission(
    scored: DataFrame, path: str, pred_col: str = "pred", single_file: bool = False
) -> None:
    """Write matchup ids and ``pred_col`` probabilities, overwriting any existing submission."""
    submission = scored.select(
        F.col("id").alias(ID_HEADING), F.col(pred_col).alias(PRED_HEADING)
    )
    write_csv(submission, path, single_file=single_file)


def write_report(
    df: DataFrame, order_by: Sequence[str], path: str, single_file: bool = False
) -> DataFrame:
    """Write sorted rows with a leading row number, and return the numbered DataFrame."""
    numbered = number_rows(df, order_by)
    write_csv(numbered, path, single_file=single_file)
    return numbered


def write_forecast_submissions(
    forecasts: DataFrame, tourney_games: DataFrame, path: str
) -> None:
    """Write the forecasts for played games in one pass, partitioned by model and setting."""
    submissions = join_forecast_outcomes(forecasts, tourney_games).select(
        matchup_id().alias(ID_HEADING),
        valid_probability().alias(PRED_HEADING),
        F.concat_ws("_", F.url_encode("model"), "setting").alias("submission"),
    )
    write_csv(
        submissions.hint("rebalance", "submission"), path, partition_by=["submission"]
    )


def read_forecast_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_forecast_submissions`` as model, setting, id and probability."""
    submissions = read_csv(spark, path, "id string, pred double, submission string")
    return submissions.select(
        F.url_decode(F.regexp_replace("submission", "_[^_]*$", "")).alias("model"),
        F.substring_index("submission", "_", -1).cast("int").alias("setting"),
        "id",
        "pred",
    )


def build_prediction_report(
    forecasts: DataFrame,
    tourney_games: DataFrame,
    teams: DataFrame,
    models_by_column: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Build a wide report of team names and probabilities for games scored by all given models.

    ``models_by_column`` maps each output probability column to its (model, setting) pair.
    """
    report = labelled_games(tourney_games)
    for column, (model, setting) in models_by_column.items():
        model_forecasts = forecasts.where(
            (F.col("model") == model) & (F.col("setting") == setting)
        )
        preds = model_forecasts.select(
            "game_id", valid_probability().alias(column)
        ).distinct()
        report = report.join(preds, "game_id")
    for side in SIDES:
        report = with_team_name(report, teams, f"{side}_team", f"{side}_team_name")
    return report.select(
        "game_id",
        matchup_id().alias("id"),
        "first_team_name",
        "second_team_name",
        *models_by_column,
    )
