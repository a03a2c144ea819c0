"""Shared training abstractions: the training set, learner interfaces and the fitted model."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.columns import pushdown_barrier
from rimcast.models.encoding import FeatureEncoding
from rimcast.operators import sampling
from rimcast.operators.predictors import is_complete
from rimcast.parallel import MAX_CONCURRENT_JOBS
from rimcast.sources.folders import materialize

Setting = Mapping[str, float]

# Each training pass sends one summary per partition, so keep partitions large to amortize the cost.
PARTITION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TrainingSet:
    """Encoded games, materialized in a deterministic layout that depends only on the data.

    ``rows`` has ``game_id``, ``label``, the feature array ``inputs``, and the array ``draws`` with
    the game's sample count in each resample. Games with a count of 0 are held out for validation.
    """

    rows: DataFrame
    encoding: FeatureEncoding
    size: int
    resamples: int = 1
    partition_bytes: int = PARTITION_BYTES

    @classmethod
    def of(cls, df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> TrainingSet:
        """Encode and materialize a model frame as a single resample containing each game once."""
        encoding, size = FeatureEncoding.fit_and_count(df)
        if size == 0:
            raise ValueError("there are no complete games to learn from")
        num_partitions = math.ceil(size * len(encoding.features) * 8 / partition_bytes)
        rows = (
            df.repartition(num_partitions, "game_id")
            .sortWithinPartitions("game_id")
            .select("game_id", "label", encoding.inputs().alias("inputs"))
        )
        return cls(
            materialize(rows), encoding, size, partition_bytes=partition_bytes
        ).whole()

    def whole(self) -> TrainingSet:
        """Return the full training set as a single resample with no holdout."""
        return replace(
            self, rows=self.rows.withColumn("draws", F.array(F.lit(1))), resamples=1
        )

    def in_folds(
        self, folds: int = sampling.FOLDS, seed: int = sampling.SEED
    ) -> TrainingSet:
        """Create stratified k-fold resamples, each holding out one fold."""
        fold = sampling.fold_number(self.rows, folds, seed)
        return self._drawn(
            F.array_insert(F.array_repeat(F.lit(1), folds - 1), fold, 0), folds
        )

    def bootstrapped(
        self, num_samples: int = sampling.BOOTSTRAP_SAMPLES, seed: int = sampling.SEED
    ) -> TrainingSet:
        """Create ``num_samples`` bootstrap resamples."""
        return self._drawn(sampling.bootstrap_draws(num_samples, seed), num_samples)

    def exactly_bootstrapped(
        self, num_samples: int, seed: int = sampling.SEED
    ) -> TrainingSet:
        """Create bootstrap resamples that are each exactly the size of the training set."""
        rows = materialize(sampling.exact_bootstrap(self.rows, num_samples, seed))
        return replace(self, rows=rows, resamples=num_samples)

    def and_whole(self) -> TrainingSet:
        """Append a resample that contains every game once."""
        rows = self.rows.withColumn("draws", F.concat("draws", F.array(F.lit(1))))
        return replace(self, rows=rows, resamples=self.resamples + 1)

    def where(self, condition: Column, size: int | None = None) -> TrainingSet:
        """Filter the games without repartitioning. Pass ``size`` to skip the row count."""
        rows = self.rows.where(condition)
        return replace(self, rows=rows, size=rows.count() if size is None else size)

    def fits_at_once(self) -> int:
        """Return how many concurrent fits saturate the cores. More would only cache more copies."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        partitions = math.ceil(
            self.size * len(self.encoding.features) * 8 / self.partition_bytes
        )
        return min(max(4 * num_cores // max(partitions, 1), 2), MAX_CONCURRENT_JOBS)

    def restricted_to(self, features: Iterable[str]) -> TrainingSet:
        """Select a subset of the features, keeping the same games and resamples."""
        encoding = self.encoding.restricted_to(features)
        if encoding == self.encoding:
            return self
        exprs = [
            f"inputs[{self.encoding.features.index(name)}]"
            for name in encoding.features
        ]
        rows = self.rows.withColumn("inputs", F.expr(f"array({', '.join(exprs)})"))
        return replace(self, rows=rows, encoding=encoding)

    def drawn_by(self, resample: int) -> DataFrame:
        """Return the training rows of a resample (0-based), repeating each game once per draw."""
        repeats = F.array_repeat(F.lit(True), F.col("draws")[resample])
        return self.rows.select("*", F.explode(repeats)).select(
            "game_id", "label", "inputs"
        )

    def held_out_by(self, resample: int) -> DataFrame:
        """Return the validation rows of a resample (0-based)."""
        return self.rows.where(F.col("draws")[resample] == 0).select("label", "inputs")

    def _drawn(self, draws: Column, num_resamples: int) -> TrainingSet:
        rows = materialize(self.rows.withColumn("draws", draws))
        return replace(self, rows=rows, resamples=num_resamples)


class Classifier(Protocol):
    """A fitted model that predicts a class from the predictor columns or the ``inputs`` array."""

    def classify(self, encoded: DataFrame) -> DataFrame:
        """Add ``prediction`` and its score: either a probability ``pred`` or a ``margin``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier in the format read by its class's ``load`` method."""


@dataclass(frozen=True)
class WinModel:
    """A fitted classifier with the feature encoding and hyperparameters used to train it."""

    encoding: FeatureEncoding
    classifier: Classifier
    setting: Setting

    def predict(self, matchups: DataFrame) -> DataFrame:
        """Add the classifier's output columns, which are null if any predictor is null."""
        encoded = matchups.withColumn("inputs", self.encoding.inputs())
        classified = self.classifier.classify(encoded)
        output_columns = [
            F.when(F.col("_complete"), F.col(name)).alias(name)
            for name in classified.columns[len(encoded.columns) :]
        ]
        flagged = classified.withColumn("_complete", is_complete())
        return flagged.select(*matchups.columns, pushdown_barrier(*output_columns))

    def with_probability(self, matchups: DataFrame, name: str) -> DataFrame:
        """Add only the first team's win probability, as ``name``, so that models can be chained."""
        return self.predict(matchups).select(
            *matchups.columns, F.col("pred").alias(name)
        )


class TuningTrials(NamedTuple):
    """The results of fitting every hyperparameter setting on every resample.

    ``held_out`` has the validation predictions: ``setting`` and ``resample`` (both 1-based),
    ``label`` and ``prediction``. ``refit`` returns a setting's classifier trained on all games.
    """

    held_out: DataFrame
    refit: Callable[[Setting], Classifier]


class Learner(ABC):
    """Base class for a classification algorithm and its hyperparameter grid."""

    name: ClassVar[str]

    @abstractmethod
    def settings(self, train: TrainingSet) -> list[Setting]:
        """Return the candidate hyperparameter settings. Earlier ones win ties in accuracy."""

    @abstractmethod
    def fit_classifier(self, train: TrainingSet, setting: Setting) -> Classifier:
        """Fit a classifier with the given hyperparameters on the first resample."""

    @abstractmethod
    def trials(self, train: TrainingSet, settings: Sequence[Setting]) -> TuningTrials:
        """Fit every setting on every resample, reusing computation across fits where possible."""

    def default_setting(self, train: TrainingSet) -> Setting:
        """Return the hyperparameters to use without tuning."""
        return self.settings(train)[0]

    def fit(self, train: TrainingSet, setting: Setting | None = None) -> WinModel:
        """Fit a model on the full training set, using defaults for unspecified hyperparameters."""
        setting = {**self.default_setting(train), **(setting or {})}
        return WinModel(
            train.encoding, self.fit_classifier(train.whole(), setting), setting
        )
