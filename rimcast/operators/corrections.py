"""Apply corrections to game results, keeping the latest correction per game.

The ledger has one row per game: its result, the timestamp and id of the applied correction, if any,
and a ``voided`` flag. Voided games remain as tombstones so older corrections cannot restore them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimcast.operators.copies import count_copies
from rimcast.sources.schemas import RESULT_COLUMNS


def initial_ledger(
    games: DataFrame, columns: Iterable[str] = RESULT_COLUMNS
) -> DataFrame:
    """Build a ledger of deduplicated, uncorrected games with the given result ``columns``."""
    return (
        count_copies(games.select("game_id", *columns), "game_id")
        .drop("copies")
        .withColumns(
            {
                "correction_id": F.lit(None).cast("bigint"),
                "issued_at": F.lit(None).cast("timestamp_ntz"),
                "voided": F.lit(False),
            }
        )
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each game, breaking ties by highest id.

    Spark keeps only the latest row per game in each task before the shuffle, so a game with many
    corrections does not cause skew.
    """
    latest_first = Window.partitionBy("game_id").orderBy(
        F.desc("issued_at"), F.desc("correction_id")
    )
    ranked = corrections.withColumn("age", F.row_number().over(latest_first))
    return ranked.where("age = 1").drop("age")


def ledger_changes(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows to upsert into the ledger, skipping stale or already applied corrections."""
    version = F.struct("issued_at", "correction_id")
    current_versions = ledger.where(F.col("correction_id").isNotNull()).select(
        "game_id", version.alias("standing")
    )
    return (
        latest_corrections(corrections)
        .join(current_versions, "game_id", "left")
        .where(F.isnull("standing") | (version > F.col("standing")))
        .select(*ledger.columns)
    )


def active_games(ledger: DataFrame) -> DataFrame:
    """Return the non-voided games, each with the id of its applied correction, if any."""
    result_columns = [name for name in RESULT_COLUMNS if name in ledger.columns]
    return ledger.where(~F.col("voided")).select(
        "game_id", "correction_id", *result_columns
    )
