"""Incremental updates to stored games and statistics from corrections and late-arriving games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.columns import prefix_columns
from rimcast.operators.corrections import ledger_changes, initial_ledger, active_games
from rimcast.operators.profiles import (
    FEATURE_COLUMNS,
    TEAM_SEASON,
    features_from_totals,
    season_totals,
)
from rimcast.sources.folders import materialize
from rimcast.sources.frames import with_hash_join_hint
from rimcast.sources.keyed_table import KeyedTable
from rimcast.sources.schemas import BASE_SNAPSHOT


class GameStore:
    """A versioned games table that is updated by merging corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["game_id"])

    def create(self, games: DataFrame) -> None:
        """Initialize the table with the originally reported games, unless it already exists."""
        self.table.merge(initial_ledger(games), version=0)

    def correct(self, corrections: DataFrame) -> None:
        """Update, insert and delete games, ignoring stale or already applied corrections."""
        changes = materialize(ledger_changes(self.table.read(), corrections))
        if not changes.isEmpty():
            self.table.merge(changes, self.table.version() + 1)

    def read(self) -> DataFrame:
        """Return the active games, each with the ID of the correction in effect, if any."""
        return active_games(self.table.read())

    def corrected_since(self, version: int) -> DataFrame:
        """Return the before and after rows of games corrected since the given table version."""
        old_df = self.table.read(before=version + 1)
        new_df = self.table.read()
        join_keys = ["game_id", "correction_id"]
        changed = (
            new_df.select(join_keys)
            .dropna()
            .join(old_df, join_keys, "anti")
            .select("game_id")
        )
        changed_ids = with_hash_join_hint(materialize(changed))
        return active_games(old_df.unionByName(new_df)).join(
            changed_ids, "game_id", "semi"
        )


class SeasonStatsStore:
    """Stored team-season statistics, updated incrementally without rereading earlier games.

    Each row stores the count behind each mean alongside its features, so that means can be
    recomputed and rounded again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, TEAM_SEASON)

    def create(self, games: DataFrame) -> None:
        """Initialize the statistics from the base snapshot's games, unless the table exists."""
        self._merge(
            season_totals(games).withColumn("change", F.lit("unchanged")),
            [BASE_SNAPSHOT],
        )

    def refresh(self, added_games: DataFrame, snapshot: int) -> None:
        """Upsert the team-seasons that have new games in a later snapshot.

        Snapshots may arrive in any order, and each is applied only once.
        """
        merged_snapshots = self.snapshots()
        if snapshot in merged_snapshots:
            return

        def accumulate(name: str) -> Column:
            new, old = F.col(name), F.col(f"old_{name}")
            is_array = name in ("sums", "counts")
            total = F.zip_with(new, old, lambda a, b: a + b) if is_array else new + old
            return F.coalesce(total, new)

        in_base = F.col("old_change").isin("unchanged", "updated")
        totals = (
            season_totals(added_games)
            .join(
                prefix_columns(self.table.read(), "old_", TEAM_SEASON),
                TEAM_SEASON,
                "left",
            )
            .withColumns(
                {name: accumulate(name) for name in ("sums", "counts", "wins", "games")}
            )
            .withColumn("change", F.when(in_base, "updated").otherwise("inserted"))
        )
        self._merge(totals, [*merged_snapshots, snapshot])

    def snapshots(self) -> list[int]:
        """Return the snapshots included in the statistics, in merge order."""
        return self.table.note()["snapshots"]

    def read(self) -> DataFrame:
        """Return each team-season's 67 features and ``change`` status since the base snapshot."""
        return self.table.read().select(*TEAM_SEASON, "change", *FEATURE_COLUMNS)

    def _merge(self, totals: DataFrame, snapshots: list[int]) -> None:
        updates = totals.select(
            *TEAM_SEASON, "change", *features_from_totals(), "counts"
        )
        self.table.merge(updates, version=len(snapshots), note={"snapshots": snapshots})
