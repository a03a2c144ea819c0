"""Queries for matchup seeds, matchup features and tournament brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimcast.functions.columns import flatten
from rimcast.jobs.history import History
from rimcast.operators import brackets, matchups, quality, seeding, standings
from rimcast.operators.predictors import PREDICTOR_ARRAYS
from rimcast.operators.profiles import FEATURE_COLUMNS, TEAM_SEASON, team_records
from rimcast.sources.tables import Tables


def seed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entrant's seed from its bracket code."""
    return matchups.seed_numbers(Tables(spark, data_dir)["tourney_entries"])


def labelled_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games with the higher team ID first, the outcome label and both seeds."""
    tables = Tables(spark, data_dir)
    games = matchups.labelled_games(tables["tourney_games"])
    return matchups.matchup_seeds(games, tables["tourney_entries"])


def parse_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse candidate IDs into season and teams, retaining rows with malformed IDs."""
    return matchups.parse_matchups(Tables(spark, data_dir)["candidate_matchups"])


def candidate_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate matchups whose first team is a tournament entrant, with both seeds."""
    entries = Tables(spark, data_dir)["tourney_entries"]
    return matchups.matchup_seeds(
        parse_matchups(spark, data_dir), entries, entered_only=True
    )


def all_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all possible matchups for each tournament."""
    return matchups.all_matchups(Tables(spark, data_dir)["tourney_entries"])


def matchup_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' names, conferences and conference wins for each tournament game."""
    tables = Tables(spark, data_dir)
    games = matchups.labelled_games(tables["tourney_games"]).drop("label")
    return matchups.matchup_context(games, History(tables, names=True).profiles())


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context, label, seeds and 67 profile differences for each tournament game."""
    history = History(Tables(spark, data_dir), names=True)
    return history.training_features().select(
        *("game_id", "season", "first_team", "second_team"),
        *matchups.CONTEXT_COLUMNS,
        *("diff_conf_wins", "label", "first_seed", "second_seed", "diff_seed"),
        *(f"diff_{name}" for name in FEATURE_COLUMNS),
    )


def flat_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the training features into named columns for tools without array support."""
    return flatten(training_features(spark, data_dir), PREDICTOR_ARRAYS)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature set for candidates whose first team is a tournament entrant."""
    history = History(Tables(spark, data_dir), names=True)
    return history.features(parse_matchups(spark, data_dir), entered_only=True)


def candidate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate matchup's head-to-head results from the same regular season."""
    candidates = parse_matchups(spark, data_dir).drop("stage")
    return standings.head_to_head(candidates, Tables(spark, data_dir)["regular_games"])


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count covered, missing and duplicate matchups in each tournament's candidates."""
    entries = Tables(spark, data_dir)["tourney_entries"]
    return quality.candidate_coverage(parse_matchups(spark, data_dir), entries)


def seed_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the better seed's win rate for each seed pair."""
    tables = Tables(spark, data_dir)
    return seeding.seed_pair_win_rates(
        tables["tourney_games"], tables["tourney_entries"]
    )


def seed_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-season baseline that predicts win probability from seed difference alone."""
    return seeding.seed_baseline_fit(labelled_matchups(spark, data_dir))


def bracket_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's exact region, final and title odds from mean scoring margins."""
    tables = Tables(spark, data_dir)
    records = team_records(tables["regular_games"])
    strengths = records.selectExpr(*TEAM_SEASON, "score_margin_mean AS strength")
    return brackets.title_odds(
        brackets.bracket_slots(tables["tourney_entries"]), strengths
    )
