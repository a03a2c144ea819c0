"""Seed-only win rates and the logistic baseline that models are compared against."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.boxscore import team_margin
from rimcast.functions.matrices import sigmoid
from rimcast.operators.matchups import matchup_seeds, winner_first

_FIT_SCHEMA = (
    "season int, games bigint, intercept double, slope double, log_loss double"
)
_MAX_NEWTON_STEPS = 200
_STEP_TOLERANCE = 1e-13


def seed_pair_win_rates(tourney_games: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the better seed's win rate and mean margin for each pair of distinct seeds."""
    winner_seed = F.col("first_seed")
    loser_seed = F.col("second_seed")
    better_seed_won = winner_seed < loser_seed
    return (
        matchup_seeds(winner_first(tourney_games), entries)
        .where(winner_seed != loser_seed)
        .groupBy(
            F.least(winner_seed, loser_seed).alias("better_seed"),
            F.greatest(winner_seed, loser_seed).alias("worse_seed"),
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(better_seed_won).alias("better_wins"),
            F.avg(better_seed_won.cast("int")).alias("win_rate"),
            F.avg(team_margin(better_seed_won)).alias("mean_margin"),
        )
    )


def seed_baseline_fit(seeded_games: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``label`` on ``diff_seed`` for each season.

    Coefficients and log loss are null if there is no unique, finite maximum likelihood estimate.
    Game and win counts per seed difference are sufficient statistics, so each season is aggregated
    to a few dozen rows before fitting, regardless of its number of games.
    """
    return (
        seeded_games.where(F.col("diff_seed").isNotNull())
        .groupBy("season", "diff_seed")
        .agg(F.count("*").alias("games"), F.sum("label").alias("wins"))
        .groupBy("season")
        .applyInPandas(_fit_season, _FIT_SCHEMA)
    )


def _fit_season(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("diff_seed")
    diffs, games, wins = (
        counts[name].to_numpy(float) for name in ("diff_seed", "games", "wins")
    )
    won, lost = diffs[wins > 0], diffs[wins < games]
    labels_overlap = (
        won.size and lost.size and won.max() > lost.min() and lost.max() > won.min()
    )
    fit = (
        _fit_logistic_curve(diffs, games, wins)
        if labels_overlap
        else (None, None, None)
    )
    return pd.DataFrame([(counts["season"].iloc[0], counts["games"].sum(), *fit)])


def _fit_logistic_curve(
    x: np.ndarray, games: np.ndarray, wins: np.ndarray
) -> tuple[float, ...]:
    """Return the intercept, slope and mean log loss, using Newton's method with step halving."""
    centre, scale = np.median(x), np.ptp(x)
    design = np.column_stack([np.ones_like(x), (x - centre) / scale])

    def log_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        total_loss = wins @ np.logaddexp(0, -logits) + (games - wins) @ np.logaddexp(
            0, logits
        )
        return total_loss / games.sum()

    weights = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        win_prob = sigmoid(design @ weights)
        hessian = design.T * (games * win_prob * (1 - win_prob)) @ design
        step = np.linalg.solve(hessian, design.T @ (wins - games * win_prob))
        while log_loss(weights + step) > log_loss(weights) + _STEP_TOLERANCE:
            step /= 2
        weights += step
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(weights))):
            break
    slope = weights[1] / scale
    return weights[0] - slope * centre, slope, log_loss(weights)
