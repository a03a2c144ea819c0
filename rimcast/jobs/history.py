"""Feature pipeline from input tables to training data, shared by all modelling jobs."""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame

from rimcast.models.training import TrainingSet
from rimcast.operators.matchups import labelled_games, matchup_features, team_features
from rimcast.operators.predictors import model_frame
from rimcast.operators.profiles import team_profiles
from rimcast.operators.sampling import stratified_split
from rimcast.sources.folders import materialize
from rimcast.sources.frames import with_hash_join_hint
from rimcast.sources.tables import Tables


class History:
    """Profiles, features and training data for a set of tables. Materialized steps run once.

    Models do not need team names, so the teams table is read only when ``names`` is true.
    """

    def __init__(self, tables: Tables, names: bool = False) -> None:
        self.tables = tables
        self.names = names

    def profiles(self) -> DataFrame:
        """Build one profile per team and season."""
        tables = self.tables
        teams = tables["teams"] if self.names else None
        return team_profiles(
            tables["regular_games"],
            tables["conf_games"],
            tables["team_conferences"],
            teams,
        )

    @cached_property
    def sheets(self) -> DataFrame:
        """Materialized team features (profiles and seeds) to join to either side of a matchup."""
        return team_features(self.profiles(), self.tables["tourney_entries"])

    def for_seasons_of(self, matchups: DataFrame) -> History:
        """Return a copy whose team features are filtered to the seasons in ``matchups``."""
        seasons = with_hash_join_hint(materialize(matchups.select("season").distinct()))
        filtered = copy.copy(self)
        filtered.sheets = self.sheets.join(seasons, "season", "semi")
        return filtered

    def features(self, matchups: DataFrame, entered_only: bool = False) -> DataFrame:
        """Build features for the given matchups, whether or not they have been played."""
        return matchup_features(matchups, self.sheets, entered_only)

    def training_features(self) -> DataFrame:
        """Return the label and features for every tournament game."""
        return self.features(labelled_games(self.tables["tourney_games"]))

    @cached_property
    def frame(self) -> DataFrame:
        """Materialized tournament games with no missing values: id, season, label and features."""
        return materialize(
            model_frame(self.training_features(), ("game_id", "season", "label"))
        )

    @cached_property
    def split(self) -> DataFrame:
        """``frame`` with a ``split`` column that holds out 30% for testing, stratified by label."""
        return stratified_split(self.frame)

    @cached_property
    def train(self) -> TrainingSet:
        """The games in the training split."""
        return TrainingSet.of(self.split.where("split = 'train'"))

    def test(self) -> DataFrame:
        """Return the games in the held-out test split."""
        return self.split.where("split = 'test'")
