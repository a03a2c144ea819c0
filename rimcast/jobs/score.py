"""Scoring jobs that predict upcoming and past tournaments and fill in brackets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.jobs.export import write_report, write_submission
from rimcast.jobs.history import History
from rimcast.models.boosting import GradientBoosting
from rimcast.models.logistic import LogisticRegression
from rimcast.models.store import load_models
from rimcast.models.training import TrainingSet, WinModel
from rimcast.operators.brackets import bracket_slots, pick_brackets
from rimcast.operators.matchups import (
    all_matchup_features,
    matchup_features,
    parse_matchups,
)
from rimcast.parallel import side_by_side
from rimcast.sources.folders import materialize
from rimcast.sources.frames import cached, union_by_name
from rimcast.sources.schemas import UPCOMING_STAGE
from rimcast.sources.tables import Tables

UPCOMING_SEASON = 2018
PAST_SEASONS = (2014, 2015, 2016, 2017)

# Short name of each saved model, used in output paths and column names.
SHORT_NAMES = {GradientBoosting.name: "gbm", LogisticRegression.name: "log"}


def score_and_export(
    tables: Tables,
    models_folder: str,
    output: str,
    stage: int = UPCOMING_STAGE,
    single_file: bool = False,
) -> DataFrame:
    """Score a stage's candidate matchups with the saved models, without retraining.

    Writes ``submission_<model>`` for each model and the numbered ``report``, which is returned.
    Candidates whose first team is not in the tournament are excluded, and those with a missing
    predictor get a null prediction. Only the candidates' season range is read.
    """
    models = load_models(tables.spark, models_folder)
    candidates = parse_matchups(
        tables["candidate_matchups"].where(F.col("stage") == stage)
    )
    season_range = candidates.agg(F.min("season"), F.max("season")).first()
    history = History(tables.in_seasons(*season_range), names=True)

    scored = history.features(candidates, entered_only=True)
    pred_columns = {
        short_name: f"pred_{short_name}" for short_name in SHORT_NAMES.values()
    }
    for name, short_name in SHORT_NAMES.items():
        scored = models[name].with_probability(scored, pred_columns[short_name])
    scored = scored.select(
        "id", "first_team_name", "second_team_name", *pred_columns.values()
    )

    # Materialize first: sorting samples its input, which would otherwise score every row twice.
    report = write_report(materialize(scored), ["id"], f"{output}/report", single_file)
    for short_name, column in pred_columns.items():
        write_submission(
            report, f"{output}/submission_{short_name}", column, single_file
        )
    return report


def fit_on_prior_seasons(
    labeled_df: DataFrame, season: int
) -> tuple[WinModel | None, int]:
    """Fit a logistic regression on games before ``season``; return it and the training row count.

    The model is ``None`` unless both classes are present.
    """
    train_df = labeled_df.where(F.col("season") < season)
    num_games, num_wins = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    model = (
        LogisticRegression().fit(TrainingSet.of(train_df))
        if 0 < num_wins < num_games
        else None
    )
    return model, num_games


def _with_prediction(model: WinModel | None, features: DataFrame) -> DataFrame:
    if model is None:
        return features.withColumn("pred", F.lit(None).cast("double"))
    return model.predict(features)


def predict_matchups(
    model: WinModel | None, matchups: DataFrame, team_features: DataFrame
) -> DataFrame:
    """Add the first team's win probability to each matchup as ``pred``; null without a model."""
    return _with_prediction(model, matchup_features(matchups, team_features)).select(
        *matchups.columns, "pred"
    )


def score_past_tournaments(
    tables: Tables,
    output: str,
    seasons: Sequence[int] = PAST_SEASONS,
    single_file: bool = False,
) -> DataFrame:
    """Score every possible matchup in each past tournament, training only on earlier seasons.

    Writes the probabilities to ``<output>/submission`` and returns them.
    """
    history = History(tables)
    team_features = history.sheets
    labeled_df = history.frame

    def score_season(season: int) -> DataFrame:
        model, num_games = fit_on_prior_seasons(labeled_df, season)
        in_season = F.col("season") == season
        entries = tables["tourney_entries"].where(in_season)
        pairs = _with_prediction(
            model, all_matchup_features(entries, team_features.where(in_season))
        )
        train_rows = F.lit(num_games).cast("bigint").alias("train_rows")
        return materialize(
            pairs.select(
                "id", "season", "first_team", "second_team", train_rows, "pred"
            )
        )

    scored = union_by_name(side_by_side(tables.spark, score_season, seasons))
    write_submission(scored, f"{output}/submission", single_file=single_file)
    return scored


def fill_brackets(tables: Tables, season: int = UPCOMING_SEASON) -> DataFrame:
    """Predict every game in a season's brackets with a logistic regression fit on prior seasons."""
    history = History(tables)
    model, _ = fit_on_prior_seasons(history.frame, season)
    in_season = F.col("season") == season
    slots = bracket_slots(tables["tourney_entries"].where(in_season))
    with cached(history.sheets.where(in_season & F.col("entered"))) as team_features:
        return pick_brackets(
            slots, lambda games: predict_matchups(model, games, team_features)
        )
