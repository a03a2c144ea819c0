"""Maintain win-loss records from a stream of corrections that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rimcast.functions.boxscore import total
from rimcast.operators.corrections import ledger_changes, initial_ledger, active_games
from rimcast.operators.profiles import TEAM_SEASON, side_rows
from rimcast.sources.folders import materialize
from rimcast.sources.frames import union_by_name
from rimcast.sources.keyed_table import KeyedTable
from rimcast.streaming.feeds import build_checkpointed_writer
from rimcast.streaming.results import records_table

_LEDGER_COLUMNS = ("season", "w_team_id", "w_score", "l_team_id", "l_score")
_METRIC_COLUMNS = ("wins", "losses", "score_margin_sum")

# Each range of 2^16 IDs shares a ledger bucket, so corrections to recent games touch few buckets.
_RUN_BITS = 16
_LEDGER_BUCKETS = 1024


def _compute_record_deltas(ledger: DataFrame, sign: int) -> DataFrame:
    """Return each active game's contribution to both teams' records; a sign of -1 retracts it."""
    return side_rows(active_games(ledger), ["score"]).selectExpr(
        *TEAM_SEASON,
        f"{sign} * bigint(won) AS wins",
        f"{sign} * bigint(NOT won) AS losses",
        f"{sign} * score_margin AS score_margin_sum",
    )


def _sum_by_team_season(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(*TEAM_SEASON)
        .agg(*[total(name).alias(name) for name in _METRIC_COLUMNS])
    )


def build_corrected_records_writer(
    games: DataFrame, corrections: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Initialize ``records_table`` from ``games`` and return a writer that applies corrections.

    A ledger tracks each game's current contribution. Each micro-batch retracts the contributions of
    the games it changes and adds their new versions, so only those games and their teams are
    written. Both tables are read as of the version before the batch, making retries idempotent.
    """
    spark = games.sparkSession
    bucket = F.pmod(
        F.shiftright(F.zeroifnull("game_id"), _RUN_BITS), F.lit(_LEDGER_BUCKETS)
    )
    ledger = KeyedTable(spark, f"{output_dir}/ledger", ["game_id"], bucket=bucket)
    records = records_table(spark, output_dir)
    ledger.merge(initial_ledger(games, _LEDGER_COLUMNS), version=0)
    records.merge(
        _sum_by_team_season(_compute_record_deltas(ledger.read(before=1), 1)), version=0
    )

    def apply_corrections(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        existing = materialize(ledger.read(before=version, keys=batch_df))
        changes = materialize(ledger_changes(existing, batch_df))
        replaced = existing.join(changes, "game_id", "semi")
        deltas = materialize(
            _sum_by_team_season(
                _compute_record_deltas(changes, 1), _compute_record_deltas(replaced, -1)
            )
        )
        updated = _sum_by_team_season(records.read(before=version, keys=deltas), deltas)
        ledger.merge(changes, version)
        records.merge(updated, version, delete=F.col("wins") + F.col("losses") == 0)

    return build_checkpointed_writer(corrections, output_dir).foreachBatch(
        apply_corrections
    )
