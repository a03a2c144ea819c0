"""Queries that prepare and inspect training data: predictors, encodings and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimcast.jobs.history import History
from rimcast.models import encoding
from rimcast.operators import predictors, sampling
from rimcast.operators.matchups import labelled_games
from rimcast.operators.profiles import memberships
from rimcast.sources.tables import Tables


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_games(Tables(spark, data_dir)["tourney_games"]).select(
        "game_id", "label"
    )


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 75 predictors for each tournament game with no missing values."""
    return predictors.model_frame(History(Tables(spark, data_dir)).training_features())


def incomplete_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games excluded from training, with the reason for exclusion."""
    tables = Tables(spark, data_dir)
    games = labelled_games(tables["tourney_games"])
    incomplete = predictors.incomplete_matchups(games, History(tables).sheets)
    return incomplete.drop("first_team", "second_team", "label")


def conference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each team's conference as a category index that is stable across seasons."""
    members = memberships(Tables(spark, data_dir)["team_conferences"])
    return encoding.category_codes(members, "conf_abbrev", "conf_code")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix for complete cases, with one-hot encoded conferences."""
    return encoding.design_matrix(History(Tables(spark, data_dir)).frame)


def numeric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardised values of the 73 numeric predictors for complete cases."""
    return predictors.numeric_matrix(History(Tables(spark, data_dir)).frame)


def predictor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric predictor's range, quartiles, mean and missing values by label."""
    return predictors.predictor_summary(
        History(Tables(spark, data_dir)).training_features()
    )


def predictor_label_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 numeric predictors by label correlation, for model-free screening."""
    return predictors.label_correlations(model_frame(spark, data_dir))


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant numeric predictors."""
    return predictors.predictor_correlations(model_frame(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact, deterministic 70/30 split of tournament games, stratified by label."""
    return sampling.stratified_split(_load_labels(spark, data_dir))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tournament games to ten deterministic, stratified folds."""
    games = _load_labels(spark, data_dir)
    return games.withColumn("fold", sampling.fold_number(games))


def bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament game's draw count in each of 25 bootstrap samples."""
    resamples = sampling.bootstrap_resamples(_load_labels(spark, data_dir))
    return resamples.select("resample", "game_id", "draws", "held_out")


def exact_bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game draw counts for 25 bootstrap samples, each exactly the size of the input."""
    draw_counts = sampling.exact_bootstrap(_load_labels(spark, data_dir))
    return draw_counts.selectExpr(
        "game_id", "posexplode(draws) AS (place, draws)"
    ).selectExpr("place + 1 AS resample", "game_id", "draws", "draws = 0 AS held_out")
