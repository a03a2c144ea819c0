"""Queries for regular-season team and conference statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimcast.functions.columns import flatten
from rimcast.jobs.history import History
from rimcast.operators import profiles, ratings, standings
from rimcast.sources.schemas import STATS
from rimcast.sources.tables import Tables


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each game into winner and loser rows with team stats, margins and venue index."""
    margin_cols = [f"{stat}_margin" for stat in STATS]
    return profiles.team_games(Tables(spark, data_dir)["regular_games"]).select(
        *("game_id", "season", "day_num", "team_id", "winner_loc"),
        *STATS,
        *margin_cols,
        *("wins", "losses", "venue_index", "games"),
    )


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 67 features for each team and season."""
    return profiles.team_season_stats(Tables(spark, data_dir)["regular_games"])


def conference_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's conference tournament wins per season."""
    return profiles.conference_wins(Tables(spark, data_dir)["conf_games"])


def team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for training and scoring: features, name, conference and conference wins."""
    return History(Tables(spark, data_dir), names=True).profiles()


def flat_team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten team profiles into one named column per feature for tools without array support."""
    return flatten(team_profiles(spark, data_dir), profiles.FEATURE_ARRAYS)


def custom_contest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's tournament field-goal stats across all seasons."""
    games = Tables(spark, data_dir)["tourney_games"]
    return profiles.contest_profiles(games, stats="FG", prefix="tourney_")


def top_teams_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 teams in each season by mean scoring margin."""
    tables = Tables(spark, data_dir)
    return standings.top_teams(tables["regular_games"], tables["teams"])


def venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-venue records underlying each team's venue index."""
    return standings.venue_records(Tables(spark, data_dir)["regular_games"])


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date stats before every game day, avoiding look-ahead bias."""
    return standings.pregame_form(Tables(spark, data_dir)["regular_games"])


def conference_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conference's record, shooting rates and tournament entrants per season."""
    tables = Tables(spark, data_dir)
    return standings.conference_summary(
        tables["regular_games"],
        tables["team_conferences"],
        tables["tourney_entries"],
        tables["conferences"],
    )


def conference_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head conference results to validate the power-conference flag."""
    tables = Tables(spark, data_dir)
    return standings.conference_head_to_head(
        tables["regular_games"], tables["team_conferences"]
    )


def opponent_adjusted_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted scoring margins that are comparable across conferences."""
    return ratings.adjusted_margins(Tables(spark, data_dir)["regular_games"])


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per profile feature and season to monitor drift."""
    return standings.profile_quartiles(team_season_stats(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's distinct opponent count."""
    return standings.distinct_opponents(Tables(spark, data_dir)["regular_games"])
