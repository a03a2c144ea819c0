"""Learners backed by MLlib pipelines, such as a small decision tree."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.models.training import Learner, Setting, TrainingSet, TuningTrials
from rimcast.operators.metrics import predicted_class
from rimcast.parallel import side_by_side
from rimcast.sources.folders import claim_output_dir, materialize
from rimcast.sources.frames import union_by_name

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

UNLIMITED = 2**31 - 1


def _feature_vector() -> Column:
    return array_to_vector(F.col("inputs")).alias("features")


def labelled_vectors(games: DataFrame) -> DataFrame:
    """Select the ``label`` and ``features`` columns that MLlib classifiers expect."""
    label = (
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return games.select(label, _feature_vector())


@dataclass(frozen=True)
class PipelineClassifier:
    """A fitted MLlib pipeline whose final stage is a classifier."""

    pipeline: PipelineModel

    @property
    def model(self) -> Model:
        """The classifier at the end of the pipeline."""
        return self.pipeline.stages[-1]

    def classify(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``pred``; a single tree also adds ``leaf``."""
        scored_df = self.pipeline.transform(encoded_df.select("*", _feature_vector()))
        pred = vector_to_array(F.col("probability"))[1]
        outputs = {"prediction": predicted_class(pred), "pred": pred}
        if "leaf" in scored_df.columns:
            outputs["leaf"] = F.col("leaf").cast("bigint")
        return scored_df.withColumns(outputs).select(*encoded_df.columns, *outputs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline in MLlib's native format."""
        self.pipeline.write().session(spark).overwrite().save(
            claim_output_dir(spark, path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PipelineClassifier:
        """Load a pipeline written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(path))


class PipelineLearner(Learner):
    """A learner that fits one MLlib pipeline per setting and resample, in parallel."""

    @abstractmethod
    def stages(
        self, train: TrainingSet, setting: Setting, resample: int
    ) -> list[Estimator]:
        """Return the pipeline stages that predict a class from ``features``."""

    def fit_classifier(
        self, train: TrainingSet, setting: Setting, resample: int = 0
    ) -> PipelineClassifier:
        pipeline = Pipeline(stages=self.stages(train, setting, resample))
        return PipelineClassifier(
            pipeline.fit(labelled_vectors(train.drawn_by(resample)))
        )

    def trials(self, train: TrainingSet, settings: Sequence[Setting]) -> TuningTrials:
        """Run trials, materializing predictions so only models being fitted stay in memory."""

        def run_trial(pair: tuple[int, int]) -> DataFrame:
            setting, resample = pair
            classifier = self.fit_classifier(train, settings[setting], resample)
            predictions_df = classifier.classify(train.held_out_by(resample))
            id_exprs = f"{setting + 1} AS setting", f"{resample + 1} AS resample"
            return materialize(
                predictions_df.selectExpr(*id_exprs, "label", "prediction")
            )

        pairs = product(range(len(settings)), range(train.resamples))
        held_out_df = union_by_name(
            side_by_side(train.rows.sparkSession, run_trial, pairs)
        )
        return TuningTrials(held_out_df, partial(self.fit_classifier, train.whole()))


@dataclass(frozen=True)
class DecisionTree(PipelineLearner):
    """A single decision tree using Gini impurity, kept small for interpretability."""

    name = "decision_tree"
    levels: int = 4
    min_leaf: int = 7
    min_gain: float = 0.01

    def settings(self, train: TrainingSet) -> list[Setting]:
        return [{"min_gain": self.min_gain}]

    def stages(
        self, train: TrainingSet, setting: Setting, resample: int
    ) -> list[Estimator]:
        return [
            classification.DecisionTreeClassifier(
                maxDepth=self.levels,
                minInstancesPerNode=self.min_leaf,
                minInfoGain=setting["min_gain"],
                leafCol="leaf",
                seed=0,
            )
        ]
