"""Streaming jobs that evaluate incoming forecasts and score matchup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rimcast.functions.columns import pushdown_barrier
from rimcast.models.training import WinModel
from rimcast.operators.comparison import MODEL_SETTING, valid_probability
from rimcast.operators.matchups import (
    attach_sides,
    feature_columns,
    labelled_games,
    with_id_parts,
)
from rimcast.operators.metrics import predicted_class
from rimcast.operators.predictors import is_complete
from rimcast.operators.probabilities import squared_error
from rimcast.sources.keyed_table import KeyedTable
from rimcast.streaming.feeds import (
    append_batch,
    build_checkpointed_writer,
    build_upsert_writer,
)
from rimcast.streaming.repeats import deduplicate_stream


def scoreboard_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the metrics table that ``build_scoreboard_writer`` maintains in ``output_dir``."""
    return KeyedTable(spark, f"{output_dir}/scoreboard", MODEL_SETTING)


def build_scoreboard_writer(
    forecasts: DataFrame, tourney_games: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Return a writer that maintains accuracy and Brier score per model and setting.

    Duplicate forecasts are counted once.
    """
    labels = labelled_games(tourney_games).select("game_id", "label")
    is_correct = (predicted_class(F.col("pred")) == F.col("label")).cast("int")
    metrics = (
        deduplicate_stream(forecasts, ["game_id", *MODEL_SETTING])
        .join(labels, "game_id", "left")
        .withColumn("pred", valid_probability())
        .groupBy(*MODEL_SETTING)
        .agg(
            F.count("*").alias("received"),
            F.count(is_correct).alias("judged"),
            F.avg(is_correct).alias("accuracy"),
            F.avg(squared_error()).alias("brier"),
        )
    )
    return build_upsert_writer(
        metrics, scoreboard_table(forecasts.sparkSession, output_dir), output_dir
    )


def score_requests(
    requests: DataFrame, team_features: DataFrame, model: WinModel
) -> DataFrame:
    """Return each requested ID with its ``status`` and, if 'scored', the probability ``pred``."""
    matchups = with_id_parts(requests)
    features = attach_sides(matchups, team_features).select(
        *matchups.columns, "first_entered", *feature_columns()
    )
    status = (
        F.when(
            F.expr("season IS NULL OR first_team IS NULL OR second_team IS NULL"),
            "malformed",
        )
        .when(F.isnull("first_entered"), "not_entered")
        .when(~is_complete(), "incomplete")
        .otherwise("scored")
    )
    return model.predict(features).select(
        "id", pushdown_barrier(status.alias("status")), "pred"
    )


def build_scoring_writer(
    requests: DataFrame, team_features: DataFrame, model: WinModel, output_dir: str
) -> DataStreamWriter:
    """Return a writer that deduplicates and scores matchup requests.

    New IDs are appended to ``<output_dir>/requests`` and their results to ``<output_dir>/answers``.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = append_batch(batch_df, f"{output_dir}/requests", batch_id)
        # Re-read as a batch DataFrame: stateful streaming plans cannot split skewed team joins.
        new_requests = team_features.sparkSession.read.schema(batch_df.schema).parquet(
            batch_path
        )
        append_batch(
            score_requests(new_requests, team_features, model),
            f"{output_dir}/answers",
            batch_id,
        )

    return build_checkpointed_writer(
        deduplicate_stream(requests.select("id"), ["id"]), output_dir
    ).foreachBatch(score_batch)
