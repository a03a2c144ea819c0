"""Streaming jobs for game results: ingestion, deduplication and running aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rimcast.functions.boxscore import total
from rimcast.functions.parsing import parse_month_day_year
from rimcast.operators.profiles import TEAM_SEASON, team_records
from rimcast.operators.result_lines import accepted_games, parse_lines, rejected_lines
from rimcast.sources.frames import cached
from rimcast.sources.keyed_table import KeyedTable
from rimcast.sources.schemas import RESULT_COLUMNS
from rimcast.streaming.feeds import (
    append_batch,
    build_checkpointed_writer,
    build_upsert_writer,
)
from rimcast.streaming.repeats import deduplicate_stream

# A report is late if it arrives at least this many calendar days after its game.
LATE_AFTER_DAYS = 2


def total_points() -> Column:
    """Return an aggregate expression that sums the non-null scores of both teams."""
    return (total("w_score") + total("l_score")).alias("points")


def ingest_lines(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Append valid games to ``<folder>/games`` and rejected lines to ``<folder>/quarantine``.

    Each quarantined line includes its rejection reason.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            append_batch(accepted_games(parsed_df), f"{folder}/games", batch_id)
            append_batch(rejected_lines(parsed_df), f"{folder}/quarantine", batch_id)

    return build_checkpointed_writer(lines, folder).foreachBatch(write_batch)


def unique_games(games: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate on ``game_id`` and append each game's first report to ``<folder>/games``."""
    deduplicated_df = deduplicate_stream(
        games.select("game_id", *RESULT_COLUMNS), ["game_id"]
    )
    return (
        build_checkpointed_writer(deduplicated_df, folder)
        .format("parquet")
        .option("path", f"{folder}/games")
    )


def records_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the team records table that a stream maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/records", TEAM_SEASON)


def live_records(games: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert team records into ``records_table``.

    There is no watermark because games that arrive years late must still be counted.
    """
    return build_upsert_writer(
        team_records(games), records_table(games.sparkSession, folder), folder
    )


def daily_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the daily totals table that ``build_daily_games_writer`` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/days", ["season", "day_num"])


def build_daily_games_writer(
    games: DataFrame, seasons: DataFrame, folder: str
) -> DataStreamWriter:
    """Upsert reports, home wins, points and late reports per game day into ``daily_totals_table``."""
    season_starts_df = seasons.select(
        "season", parse_month_day_year(F.col("day_zero")).alias("start")
    )
    game_date = F.date_add("start", "day_num")
    is_late = (
        F.datediff(F.col("reported_at").cast("date"), game_date) >= LATE_AFTER_DAYS
    )
    daily_totals_df = (
        games.join(season_starts_df, "season", "left")
        .groupBy("season", "day_num")
        .agg(
            F.max(game_date).alias("game_date"),
            F.count("*").alias("reports"),
            F.count_if(F.col("winner_loc") == "H").alias("home_wins"),
            total_points(),
            F.count_if(is_late).alias("late_reports"),
        )
    )
    return build_upsert_writer(
        daily_totals_df, daily_totals_table(games.sparkSession, folder), folder
    )
