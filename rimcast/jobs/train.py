"""Training job that tunes and compares five classifiers and saves two for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.jobs.history import History
from rimcast.models import explain
from rimcast.models.boosting import GradientBoosting
from rimcast.models.forest import RandomForest
from rimcast.models.logistic import LogisticRegression
from rimcast.models.mllib import DecisionTree
from rimcast.models.network import NeuralNetwork
from rimcast.models.store import save_models
from rimcast.models.svm import LinearSvm
from rimcast.models.training import Learner, TrainingSet, WinModel
from rimcast.models.tuning import Tuning, tune
from rimcast.operators import comparison, metrics
from rimcast.operators.predictors import NUMERIC_PREDICTORS
from rimcast.operators.probabilities import roc_curve
from rimcast.parallel import side_by_side
from rimcast.sources.frames import union_by_name, store, write_table, write_tables
from rimcast.sources.tables import Tables

TREE_LEARNERS = (RandomForest(), GradientBoosting())
LEARNERS = (*TREE_LEARNERS, LinearSvm(), NeuralNetwork(), LogisticRegression())
SAVED_MODELS = (GradientBoosting.name, LogisticRegression.name)


def select_training_inputs(learner: Learner, train: TrainingSet) -> TrainingSet:
    """Select only the numeric predictors for gradient boosting, and all 75 for other learners."""
    numeric_only = learner.name == GradientBoosting.name
    return train.restricted_to(NUMERIC_PREDICTORS) if numeric_only else train


def fit_untuned(learners: Sequence[Learner], train: TrainingSet) -> dict[str, WinModel]:
    """Fit each learner with its default hyperparameters and return the models by name."""
    return dict(
        side_by_side(
            train.rows.sparkSession,
            lambda learner: (
                learner.name,
                learner.fit(select_training_inputs(learner, train)),
            ),
            learners,
        )
    )


def predict_with_models(models: Mapping[str, WinModel], games: DataFrame) -> DataFrame:
    """Score each game of a train/test split with every model, dropping the predictor columns."""
    predictors = [
        name for name in games.columns if name not in ("game_id", "label", "split")
    ]
    return union_by_name(
        model.predict(games).drop(*predictors).select(F.lit(name).alias("model"), "*")
        for name, model in models.items()
    )


def refit_on_top_features(
    history: History,
    forest: WinModel,
    output: str,
    learners: Sequence[Learner] = TREE_LEARNERS,
    folds: TrainingSet | None = None,
) -> DataFrame:
    """Refit the learners on the features with the highest importance in ``forest``.

    If ``folds`` is given, the learners are also tuned on those folds. Writes ``features``, the
    refitted forest's ``refit_importance``, ``predictions`` and the reports under ``output``, and
    returns the predictions. Features are selected on the training set, so only the test set gives
    an unbiased evaluation of these models.
    """
    spark = history.tables.spark
    top_features = explain.top_features(spark, forest)
    reduced_train = (folds or history.train).restricted_to(top_features)
    if folds:
        tunings = side_by_side(
            spark, lambda learner: tune(learner, reduced_train), learners
        )
        write_tuning_report(tunings, output)
        models = [tuning.model for tuning in tunings]
    else:
        models = side_by_side(
            spark, lambda learner: learner.fit(reduced_train), learners
        )
    refit_models = {
        learner.name: model for learner, model in zip(learners, models, strict=True)
    }

    write_table(explain.forest_importance(spark, forest), f"{output}/features")
    refit_importance = explain.forest_importance(spark, refit_models[RandomForest.name])
    write_table(refit_importance, f"{output}/refit_importance")
    scored = predict_with_models(refit_models, history.split).withColumn(
        "feature_count", F.lit(len(top_features))
    )
    scored = store(scored, f"{output}/predictions")
    _write_test_metrics(scored.where("split = 'test'"), output)
    return scored


def _write_test_metrics(predictions: DataFrame, output: str) -> DataFrame:
    score = F.coalesce(
        *[name for name in ("pred", "margin") if name in predictions.columns]
    )
    reports = {
        "test_confusion": metrics.confusion_matrix(predictions, ["model"]),
        "test_significance": metrics.accuracy_tests(predictions, ["model"]),
        "test_roc_curve": roc_curve(
            predictions.withColumn("score", score), ["model"], "score"
        ),
    }
    write_tables(reports, output)
    return store(
        metrics.classification_metrics(predictions, ["model"]), f"{output}/test_metrics"
    )


def write_tuning_report(tunings: Sequence[Tuning], output: str) -> DataFrame:
    """Write ``resample_metrics`` and ``tuning_results`` under ``output``; return the latter."""
    per_resample = (
        t.per_resample.withColumn("description", t.description()) for t in tunings
    )
    per_setting = (
        t.results().withColumn("description", t.description()) for t in tunings
    )
    write_table(union_by_name(per_resample), f"{output}/resample_metrics")
    return store(union_by_name(per_setting), f"{output}/tuning_results")


def _tune_with_bootstrap(history: History, learner: Learner, output: str) -> WinModel:
    """Tune on bootstrap samples, write the tuning and test reports, and return the model."""
    tuning = tune(learner, history.train.bootstrapped())
    write_tuning_report([tuning], output)
    predictions = predict_with_models({learner.name: tuning.model}, history.test())
    _write_test_metrics(store(predictions, f"{output}/test_predictions"), output)
    return tuning.model


def _write_tree_report(train: TrainingSet, output: str) -> None:
    """Fit a single decision tree and write its top feature importances and its nodes."""
    spark = train.rows.sparkSession
    tree = DecisionTree().fit(train)
    write_table(explain.tree_importance(spark, tree), f"{output}/tree_importance")
    write_table(explain.tree_nodes(tree, train), f"{output}/tree_nodes")


def train_and_save(
    tables: Tables,
    output: str,
    learners: Sequence[Learner] = LEARNERS,
    thorough: bool = False,
) -> DataFrame:
    """Train on the base snapshot and return one row of evaluation metrics per learner.

    All learners are tuned on the same ten cross-validation folds and then evaluated on the test
    set. The gradient boosting and logistic regression models are saved to ``<output>/models`` and
    all reports to ``<output>/reports``, overwriting those of a previous run. A ``thorough`` run
    takes about three times as long: it selects the top features with a random forest tuned on
    bootstrap samples, and also tunes the models refitted on those features.
    """
    spark = tables.spark
    reports_folder = f"{output}/reports"
    history = History(tables.base_snapshot())
    folds = history.train.in_folds()
    tree_learners = [
        x for x in learners if isinstance(x, (RandomForest, GradientBoosting))
    ]

    def tune_and_report(learner: Learner) -> tuple[str, Tuning]:
        tuning = tune(learner, select_training_inputs(learner, folds))
        if learner.name == RandomForest.name:
            forest = tuning.model
            if thorough:
                forest = _tune_with_bootstrap(
                    history, learner, f"{reports_folder}/bootstrap_forest"
                )
            refit_on_top_features(
                history,
                forest,
                f"{reports_folder}/top_features",
                tree_learners,
                folds if thorough else None,
            )
        if learner.name == NeuralNetwork.name:
            importance = explain.network_importance(spark, tuning.model)
            write_table(importance, f"{reports_folder}/network_importance")
        return learner.name, tuning

    # The decision tree report does not depend on tuning, so the two run concurrently.
    tuning_step = partial(side_by_side, spark, tune_and_report, learners)
    tree_step = partial(_write_tree_report, history.train, reports_folder)
    tunings = dict(
        side_by_side(spark, lambda step: step(), [tuning_step, tree_step])[0]
    )
    models = {name: tuning.model for name, tuning in tunings.items()}
    if models_to_save := {
        name: models[name] for name in SAVED_MODELS if name in models
    }:
        save_models(spark, models_to_save, f"{output}/models")

    tuning_results = write_tuning_report(list(tunings.values()), reports_folder)
    fold_metrics = union_by_name(tuning.per_resample for tuning in tunings.values())
    cv_stats = store(
        comparison.model_comparison(fold_metrics), f"{reports_folder}/model_comparison"
    )
    predictions = store(
        predict_with_models(models, history.test()),
        f"{reports_folder}/test_predictions",
    )
    summary = _build_training_summary(
        tuning_results,
        cv_stats,
        _write_test_metrics(predictions, reports_folder),
        history.train.size,
    )
    return store(summary, f"{reports_folder}/summary")


def _build_training_summary(
    tuning_results: DataFrame,
    cv_stats: DataFrame,
    test_metrics: DataFrame,
    train_rows: int,
) -> DataFrame:
    return (
        tuning_results.where("best")
        .join(cv_stats.where("metric = 'accuracy'"), "model")
        .join(test_metrics, "model", "left")
        .select(
            "model",
            F.col("description").alias("setting"),
            F.lit(train_rows).cast("bigint").alias("train_rows"),
            F.coalesce("games", F.lit(0)).alias("test_rows"),
            F.col("min_value").alias("cv_min"),
            *[
                F.col(name).alias(f"cv_{name}")
                for name in ("q1", "median", "mean", "q3")
            ],
            F.col("max_value").alias("cv_max"),
            F.col("accuracy").alias("test_accuracy"),
            F.col("kappa").alias("test_kappa"),
            F.col("balanced_accuracy").alias("test_auc"),
            F.col("model").isin(*SAVED_MODELS).alias("saved"),
        )
    )
