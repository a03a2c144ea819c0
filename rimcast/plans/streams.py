"""Backfills that replay a stored table through a streaming job and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.jobs.history import History
from rimcast.jobs.train import fit_untuned
from rimcast.models.logistic import LogisticRegression
from rimcast.models.store import load_models, save_models
from rimcast.models.training import TrainingSet
from rimcast.sources.folders import new_work_dir
from rimcast.sources.schemas import RESULT_COLUMNS
from rimcast.sources.tables import Tables
from rimcast.streaming import corrections, forecasts, results
from rimcast.streaming.feeds import run_available_now, replay_table


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    """Return a stream that replays ``table`` and a new working directory for the job."""
    work_dir = new_work_dir(spark, f"{table}-stream")
    return replay_table(Tables(spark, data_dir), table, f"{work_dir}/inbox"), work_dir


def stream_result_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw result lines into the typed game table and return a summary per season."""
    lines, work_dir = _prepare_backfill(spark, data_dir, "result_lines")
    run_available_now(results.ingest_lines(lines, work_dir))
    return (
        spark.read.parquet(f"{work_dir}/games")
        .groupBy("season")
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("file_name").alias("files"),
            results.total_points(),
            F.max("day_num").alias("last_day"),
        )
    )


def stream_unique_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of game reports and return one row per game."""
    games, work_dir = _prepare_backfill(spark, data_dir, "regular_games")
    run_available_now(results.unique_games(games, work_dir))
    schema = games.select("game_id", *RESULT_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{work_dir}/games")


def stream_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each team's record, margin and shooting rates from streamed games."""
    games, work_dir = _prepare_backfill(spark, data_dir, "regular_games")
    run_available_now(results.live_records(games, work_dir))
    return results.records_table(spark, work_dir).read()


def stream_daily_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count total and late-reported games per calendar day."""
    games, work_dir = _prepare_backfill(spark, data_dir, "regular_games")
    run_available_now(
        results.build_daily_games_writer(
            games, Tables(spark, data_dir)["seasons"], work_dir
        )
    )
    return results.daily_totals_table(spark, work_dir).read()


def stream_corrected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of game corrections and return the updated win-loss records."""
    stream_df, work_dir = _prepare_backfill(spark, data_dir, "game_corrections")
    run_available_now(
        corrections.build_corrected_records_writer(
            Tables(spark, data_dir)["regular_games"], stream_df, work_dir
        )
    )
    return results.records_table(spark, work_dir).read()


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a stream of forecasts and return the metrics for each model and setting."""
    stream_df, work_dir = _prepare_backfill(spark, data_dir, "forecasts")
    run_available_now(
        forecasts.build_scoreboard_writer(
            stream_df, Tables(spark, data_dir)["tourney_games"], work_dir
        )
    )
    return forecasts.scoreboard_table(spark, work_dir).read()


def stream_candidate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic model, then use it to score a stream of matchup requests."""
    requests, work_dir = _prepare_backfill(spark, data_dir, "candidate_matchups")
    history = History(Tables(spark, data_dir))
    fitted_models = fit_untuned([LogisticRegression()], TrainingSet.of(history.frame))
    save_models(spark, fitted_models, f"{work_dir}/models")

    model = load_models(spark, f"{work_dir}/models")[LogisticRegression.name]
    run_available_now(
        forecasts.build_scoring_writer(requests, history.sheets, model, work_dir)
    )
    return spark.read.parquet(f"{work_dir}/answers").drop("delivery")
