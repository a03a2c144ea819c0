"""Incremental rescoring of stored predictions for upcoming matchups after game corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.jobs.maintain import GameStore
from rimcast.jobs.score import predict_matchups
from rimcast.models.logistic import LogisticRegression
from rimcast.models.store import load_models
from rimcast.operators.matchups import (
    attach_sides,
    matchup_seeds,
    parse_matchups,
    team_features,
)
from rimcast.operators.profiles import team_profiles
from rimcast.sources.folders import materialize
from rimcast.sources.keyed_table import KeyedTable
from rimcast.sources.schemas import UPCOMING_STAGE
from rimcast.sources.tables import Tables

_MATCHUP_COLUMNS = ("id", "season", "first_team", "second_team")


class ForecastStore:
    """A saved model's predictions in ``<folder>/forecasts``, kept in sync with ``<folder>/games``.

    No model is trained here. Predictions record the version of the games table they were computed
    from, so if a run stops between the two table updates, the next run completes it.
    """

    def __init__(
        self,
        tables: Tables,
        models_folder: str,
        folder: str,
        model: str = LogisticRegression.name,
    ) -> None:
        self.tables = tables
        self.model = load_models(tables.spark, models_folder)[model]
        self.games = GameStore(tables.spark, f"{folder}/games")
        self.table = KeyedTable(tables.spark, f"{folder}/forecasts", ["id"])

    def create(self, stage: int = UPCOMING_STAGE) -> None:
        """Store the games and score a stage's candidate matchups, skipping completed steps.

        Candidates whose first team is not in the tournament are excluded.
        """
        self.games.create(self.tables["regular_games"])
        if self.table.version() is None:
            candidates = parse_matchups(
                self.tables["candidate_matchups"].where(F.col("stage") == stage)
            )
            eligible = matchup_seeds(
                candidates, self.tables["tourney_entries"], entered_only=True
            )
            scored = self._scored(eligible.select(*_MATCHUP_COLUMNS))
            self._merge(scored.withColumn("pred_before", F.col("pred")), affected=False)

    def correct(self, corrections: DataFrame) -> None:
        """Merge corrections into the games table and rescore only the affected matchups.

        A matchup is affected if either team appears in a corrected game of the same season, before
        or after the correction. Stale or already applied corrections are ignored.
        """
        self.games.correct(corrections)
        if self.table.holds(self.games.table.version()):
            return
        affected_teams = (
            self.games.corrected_since(self.table.version())
            .select(
                "season", F.explode(F.array("w_team_id", "l_team_id")).alias("team_id")
            )
            .distinct()
            .withColumn("corrected", F.lit(True))
        )
        forecasts = attach_sides(self.table.read(), affected_teams)
        affected = forecasts.where("first_corrected OR second_corrected")
        self._merge(
            self._scored(affected.select(*_MATCHUP_COLUMNS, "pred_before")),
            affected=True,
        )

    def read(self) -> DataFrame:
        """Return each matchup's initial and current probability, flagging those rescored.

        A probability is null if any of its predictors is null.
        """
        return self.table.read().select("id", "affected", "pred_before", "pred_after")

    def _scored(self, matchups: DataFrame) -> DataFrame:
        """Add ``pred`` based on the current games, aggregating only the matchups' season range."""
        matchups = materialize(matchups)
        season_range = matchups.agg(F.min("season"), F.max("season")).first()
        tables = self.tables.in_seasons(*season_range)
        games = self.games.read().where(F.col("season").between(*season_range))
        profiles = team_profiles(
            games, tables["conf_games"], tables["team_conferences"], None
        )
        return predict_matchups(
            self.model, matchups, team_features(profiles, tables["tourney_entries"])
        )

    def _merge(self, scored: DataFrame, affected: bool) -> None:
        result_columns = [
            F.lit(affected).alias("affected"),
            F.col("pred").alias("pred_after"),
        ]
        updates = scored.select(*_MATCHUP_COLUMNS, "pred_before", *result_columns)
        self.table.merge(updates, self.games.table.version())
