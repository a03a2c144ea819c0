"""Model validation checks: backtesting, team order bias and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.jobs.history import History
from rimcast.jobs.score import PAST_SEASONS, predict_matchups, fit_on_prior_seasons
from rimcast.models.training import WinModel
from rimcast.operators import drift, metrics, probabilities
from rimcast.operators.matchups import (
    labelled_games,
    matchup_seeds,
    parse_matchups,
    swap_sides,
)
from rimcast.parallel import side_by_side
from rimcast.sources.folders import materialize
from rimcast.sources.frames import union_by_name
from rimcast.sources.schemas import UPCOMING_STAGE


def run_backtest(history: History, seasons: Sequence[int] = PAST_SEASONS) -> DataFrame:
    """Backtest each past season's submission against the games actually played.

    Teams are ordered as in a submission, lower team id first. ``seed_accuracy`` is the baseline
    accuracy of picking the better seed in the same games, with equal seeds counting as 0.5.
    """
    games = swap_sides(labelled_games(history.tables["tourney_games"]))
    games = games.withColumn("label", 1 - F.col("label"))
    team_features = history.sheets
    training_df = history.frame

    def score_season(season: int) -> DataFrame:
        in_season = F.col("season") == season
        model, _ = fit_on_prior_seasons(training_df, season)
        return predict_matchups(
            model, games.where(in_season), team_features.where(in_season)
        )

    scored = union_by_name(side_by_side(history.tables.spark, score_season, seasons))
    label = F.col("label")
    seed_pred = (1 - F.sign("diff_seed")) / 2
    return (
        matchup_seeds(scored.dropna(subset="pred"), history.tables["tourney_entries"])
        .groupBy("season")
        .agg(
            *probabilities.losses(),
            F.avg((metrics.predicted_class(F.col("pred")) == label).cast("int")).alias(
                "accuracy"
            ),
            F.avg(1 - F.abs(seed_pred - label)).alias("seed_accuracy"),
        )
    )


def compute_team_order_bias(
    model: WinModel, matchups: DataFrame, team_features: DataFrame
) -> DataFrame:
    """Measure, per season, how much the predicted win probability depends on team order.

    Models are trained with the higher team id first, but mostly score with the lower id first.
    ``gap`` is the sum of both teams' win probabilities, each scored as the first team, minus 1.
    ``flipped`` counts the matchups whose predicted winner changes with the order.
    """
    original_preds = predict_matchups(model, matchups, team_features).withColumnRenamed(
        "pred", "asked"
    )
    paired_preds = predict_matchups(model, swap_sides(original_preds), team_features)
    gap = F.col("asked") + F.col("pred") - 1
    return paired_preds.groupBy("season").agg(
        F.count(gap).alias("matchups"),
        F.avg(gap).alias("mean_gap"),
        F.max(F.abs(gap)).alias("widest_gap"),
        F.count_if((F.col("asked") > 0.5) == (F.col("pred") > 0.5)).alias("flipped"),
    )


def compute_candidate_drift(
    history: History,
    first_col: str = drift.FIRST_DIFFERENCE,
    last_col: str = drift.LAST_DIFFERENCE,
    stage: int = UPCOMING_STAGE,
) -> DataFrame:
    """Compute drift between the training games and a stage's candidates for a range of features.

    Team features are filtered to the candidates' seasons before the join.
    """
    candidates = parse_matchups(
        history.tables["candidate_matchups"].where(F.col("stage") == stage)
    )
    candidates = materialize(candidates)
    features = history.for_seasons_of(candidates).features(
        candidates, entered_only=True
    )
    return drift.predictor_drift(history.frame, features, first_col, last_col)
