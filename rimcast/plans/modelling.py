"""Queries that fit, tune, explain and save classifiers for tournament game outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.jobs import exploratory_tree, selection, train, whole_frame
from rimcast.jobs.cross_validate import out_of_fold_predictions
from rimcast.jobs.history import History
from rimcast.models import explain
from rimcast.models.boosting import GradientBoosting
from rimcast.models.forest import RandomForest
from rimcast.models.logistic import LogisticRegression
from rimcast.models.mllib import DecisionTree
from rimcast.models.network import NeuralNetwork
from rimcast.models.store import load_models, save_models
from rimcast.models.svm import LinearSvm
from rimcast.models.training import Learner, TrainingSet
from rimcast.models.tuning import tune
from rimcast.sources.folders import new_work_dir
from rimcast.sources.frames import union_by_name, store
from rimcast.sources.tables import Tables

_OUTCOME_COLUMNS = ("game_id", "label", "split", "prediction")
_SEARCH_RESULT_COLUMNS = (
    "train_rows",
    "accuracy_mean",
    "accuracy_sd",
    "kappa_mean",
    "kappa_sd",
    "best",
)


def _load_history(spark: SparkSession, data_dir: str) -> History:
    return History(Tables(spark, data_dir))


def _fit_and_predict(history: History, learner: Learner, *columns: str) -> DataFrame:
    """Fit on the training split with default hyperparameters and predict on both splits."""
    model = learner.fit(train.select_training_inputs(learner, history.train))
    param_cols = {name: F.lit(value) for name, value in model.setting.items()}
    return (
        model.predict(history.split)
        .withColumns(param_cols)
        .select(*_OUTCOME_COLUMNS, *columns)
    )


def _search(learner: Learner, resampled: TrainingSet) -> DataFrame:
    """Tune a learner and save its per-resample metrics and refitted model to a work directory."""
    spark = resampled.rows.sparkSession
    inputs = train.select_training_inputs(learner, resampled)
    tuning = tune(learner, inputs)
    work_dir = new_work_dir(spark, f"{learner.name}-search")
    store(
        tuning.per_resample.select("*", *tuning.parameters()),
        f"{work_dir}/resample_metrics",
    )
    save_models(spark, {learner.name: tuning.model}, f"{work_dir}/models")
    return tuning.results().select(
        "*",
        *tuning.parameters(),
        F.lit(len(inputs.encoding.features)).alias("feature_count"),
        F.lit(inputs.size).cast("bigint").alias("train_rows"),
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and probabilities with unregularised logistic regression."""
    return _fit_and_predict(
        _load_history(spark, data_dir), LogisticRegression(), "pred"
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's class, probability and leaf with a single decision tree."""
    return _fit_and_predict(
        _load_history(spark, data_dir), DecisionTree(), "pred", "leaf"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and probabilities with a 500-tree random forest."""
    return _fit_and_predict(
        _load_history(spark, data_dir), RandomForest(), "pred", "mtry"
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and probabilities with gradient-boosted trees on the numeric predictors."""
    history = _load_history(spark, data_dir)
    return _fit_and_predict(
        history, GradientBoosting(), "pred", "trees", "shrinkage", "depth"
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and signed margins with a linear SVM."""
    return _fit_and_predict(_load_history(spark, data_dir), LinearSvm(), "margin")


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and probabilities with a single-hidden-layer neural network."""
    return _fit_and_predict(
        _load_history(spark, data_dir), NeuralNetwork(), "pred", "hidden_units"
    )


def boosting_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over 18 gradient boosting settings with ten-fold cross-validation."""
    results = _search(
        GradientBoosting(), _load_history(spark, data_dir).train.in_folds()
    )
    return results.select(
        "trees", "shrinkage", "depth", "min_leaf", *_SEARCH_RESULT_COLUMNS, "kappa_rank"
    )


def forest_bootstrap_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three random forest ``mtry`` (features per split) values on 25 bootstrap samples."""
    results = _search(
        RandomForest(), _load_history(spark, data_dir).train.bootstrapped()
    )
    return results.select("setting", "mtry", "feature_count", *_SEARCH_RESULT_COLUMNS)


def forest_fold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three random forest ``mtry`` values on the same ten folds as the other searches."""
    results = _search(RandomForest(), _load_history(spark, data_dir).train.in_folds())
    return results.select("setting", "mtry", "feature_count", *_SEARCH_RESULT_COLUMNS)


def network_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three hidden layer sizes with ten-fold cross-validation."""
    results = _search(NeuralNetwork(), _load_history(spark, data_dir).train.in_folds())
    return results.select("hidden_units", *_SEARCH_RESULT_COLUMNS)


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold logistic probabilities for tournament games with no missing predictors."""
    work_dir = new_work_dir(spark, "out-of-fold")
    return out_of_fold_predictions(
        _load_history(spark, data_dir).frame, LogisticRegression(), work_dir
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients needed to score matchups in external systems."""
    return (
        LogisticRegression()
        .fit(_load_history(spark, data_dir).train)
        .classifier.coefficients(spark)
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's top ten predictors by importance."""
    return explain.tree_importance(
        spark, DecisionTree().fit(_load_history(spark, data_dir).train)
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree as a table of rules."""
    training_set = _load_history(spark, data_dir).train
    return explain.tree_nodes(DecisionTree().fit(training_set), training_set)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 40 feature importances, scaled from 0 to 100."""
    return explain.forest_importance(
        spark, RandomForest().fit(_load_history(spark, data_dir).train)
    )


def network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neural network's feature importances from its connection weights."""
    return explain.network_importance(
        spark, NeuralNetwork().fit(_load_history(spark, data_dir).train)
    )


def top_feature_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with forest and boosting models refitted on the forest's top 40 features."""
    history = _load_history(spark, data_dir)
    forest = RandomForest().fit(history.train)
    predictions = train.refit_on_top_features(
        history, forest, new_work_dir(spark, "top-features")
    )
    return predictions.select("model", *_OUTCOME_COLUMNS, "pred", "feature_count")


def select_and_tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature selection job and return one row per setting of its three tuned models."""
    work_dir = new_work_dir(spark, "selection")
    history = _load_history(spark, data_dir)
    return selection.select_and_tune(
        history, work_dir, RandomForest(), GradientBoosting()
    )


def selected_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranks of the tuned forest's top 40 features before and after refitting on them."""
    forest = RandomForest()
    training_set = _load_history(spark, data_dir).train
    tunings = selection.tune_on_top_features(
        training_set, forest, {selection.TOP_FOREST: forest}
    )
    return selection.feature_report(spark, tunings)


def save_and_restore_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two models' probabilities for each game before and after a save/load round trip."""
    history = _load_history(spark, data_dir)
    model_dir = new_work_dir(spark, "models")
    fitted = train.fit_untuned(
        [GradientBoosting(), LogisticRegression()], history.train
    )
    save_models(spark, fitted, model_dir)
    restored = load_models(spark, model_dir)

    def compare_predictions(name: str) -> DataFrame:
        before = fitted[name].with_probability(history.frame, "pred_fitted")
        after = restored[name].with_probability(before, "pred_restored")
        model_col = F.lit(name).alias("model")
        return after.select(
            model_col, "game_id", "label", "pred_fitted", "pred_restored"
        )

    return union_by_name(map(compare_predictions, fitted))


def train_and_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return one row for each of the five tuned classifiers."""
    return train.train_and_save(
        Tables(spark, data_dir), new_work_dir(spark, "training")
    )


def export_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gradient-boosted trees as a self-contained table for scoring.

    Boosting is initialised from the prior odds and applies shrinkage to every tree.
    """
    work_dir = new_work_dir(spark, "boosted-trees")
    return whole_frame.export_boosted_trees(
        _load_history(spark, data_dir).frame, work_dir
    )


def forest_out_of_bag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's in-bag and out-of-bag votes from a full-depth random forest."""
    work_dir = new_work_dir(spark, "deep-forest")
    return whole_frame.out_of_bag_votes(_load_history(spark, data_dir).frame, work_dir)


def tune_penalised_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and fitted weights for a 3x3 grid of network sizes and weight decays."""
    work_dir = new_work_dir(spark, "penalised-network")
    return whole_frame.tune_penalised_network(
        _load_history(spark, data_dir).frame, work_dir
    )


def prune_and_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune a deep tree and return training and validation errors for each subtree size."""
    work_dir = new_work_dir(spark, "pruned-tree")
    return exploratory_tree.prune_and_validate(
        _load_history(spark, data_dir).frame, work_dir
    )


def tree_surrogate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split of the pruned tree with its surrogate splits on other predictors."""
    work_dir = new_work_dir(spark, "surrogates")
    return exploratory_tree.find_surrogates(
        _load_history(spark, data_dir).frame, work_dir
    )
