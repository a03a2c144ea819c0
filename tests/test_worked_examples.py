"""Tests for report queries on a small synthetic dataset with hand-computed expected values."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimcast.models.encoding import MAX_LEVELS, design_matrix
from rimcast.plans.catalog import QUERIES
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    entry,
    make_game,
    make_result_line,
)

# By default, the winner scores 70 on 25-of-50 shooting and the loser scores 60 on 22-of-55.
TABLES = {
    "regular_games": [
        make_game(1, 1, 2, day_num=1),
        make_game(2, 3, 1, day_num=2, winner_loc="A", w_score=64),
        make_game(3, 1, 3, day_num=2, winner_loc="N", l_score=None),
        make_game(4, 2, 3, day_num=5, winner_loc="h", snapshot=2),
        make_game(5, 1, 4, day_num=7),
    ],
    "tourney_games": [
        make_game(11, 1, 2),
        make_game(12, 3, 1, w_score=62),
        make_game(13, 2, 3),
        make_game(14, 1, 4),
        make_game(15, 5, 2),
    ],
    "conf_games": [(2012, "sec", 100, 1, 2, 1), (2012, "SEC", 101, 1, 2, 2)],
    "team_conferences": [
        (2012, 1, "sec"),
        (2012, 1, "sec"),
        (2012, 2, "sec"),
        (2012, 3, "ivy"),
    ],
    "tourney_entries": [
        entry(1, "W01"),
        entry(2, "W02"),
        entry(3, "X02"),
        entry(5, "X03") | {"snapshot": 2},
    ],
    "teams": [(team, f"Team {team}", 2000, 2020) for team in (1, 2, 3, 5)],
    "conferences": [("sec", "Southeast")],
    "candidate_matchups": [
        ("2012_1_3", 1),
        ("2012_3_1", 2),
        ("2012_2_5", 1),
        ("2012_2_2", 1),
    ],
    "forecasts": [
        *[
            (game_id, "a", 1, 1, pred)
            for game_id, pred in {11: 0.3, 12: 0.35, 13: 1.0}.items()
        ],
        *[
            (game_id, "b", 1, 1, pred)
            for game_id, pred in {11: 0.1, 12: 0.95, 13: 1.5}.items()
        ],
        (99, "b", 1, 1, 0.5),
    ],
    "result_lines": [
        (1, "f", 1, make_result_line(season="header")),
        (
            2,
            "f",
            2,
            make_result_line(
                day_num="NA", w_team_id=2**31, w_score="7.5", l_team_id="x"
            ),
        ),
        (3, "f", 3, make_result_line(day_num="", l_score="NA") + "\r"),
        (4, "f", 4, "too,short"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return lambda name: QUERIES[name](spark, str(data_dir))


def test_pregame_form_uses_only_prior_days(run):
    assert_rows_equal(
        run("pregame_form").where("team_id = 1").drop("season", "team_id"),
        [
            (1, 0, 0, None, None),
            (2, 1, 1, 10.0, 0.5),
            (7, 3, 2, (10 - 4) / 2, 72 / 155),
        ],
    )


def test_venue_records_use_team_relative_venue(run):
    assert_rows_equal(
        run("venue_records").where("team_id IN (1, 3)").drop("season"),
        [
            (1, "home", 2, 1, 16, 0),
            (1, "neutral", 1, 0, 0, 1),
            (3, "away", 1, 0, 4, 2),
            (3, "neutral", 0, 1, 0, -1),
            (3, "unknown", 0, 1, -10, 0),
        ],
    )


def test_conference_head_to_head_excludes_intra_conference_games(run):
    assert_rows_equal(
        run("conference_head_to_head"), [(2012, "ivy", "sec", 0, 1, 3, 1, (4 - 10) / 2)]
    )


def test_conference_summary_computes_pooled_shooting_percentages(run):
    assert_rows_equal(
        run("conference_season_summary"),
        [
            (2012, "sec", "Southeast", 2, 2, 4, 2, 144 / 310, 32 / 100, 80 / 112),
            (2012, "ivy", None, 1, 1, 1, 2, 69 / 160, 17 / 55, 35 / 52),
        ],
    )


def test_reversed_candidate_matchup_negates_margin(run):
    assert_rows_equal(
        run("candidate_head_to_head"),
        [
            ("2012_1_3", 2012, 1, 3, 2, 1, -4.0, 2),
            ("2012_3_1", 2012, 3, 1, 2, 1, 4.0, 2),
            ("2012_2_5", 2012, 2, 5, 0, 0, None, None),
        ],
    )


def test_candidate_coverage_counts_reversed_pair_as_duplicate(run):
    assert_rows_equal(run("candidate_coverage"), [(2012, 1, 4, 6, 2, 4, 1)])


def test_seed_pairs_exclude_equal_and_unknown_seeds(run):
    assert_rows_equal(
        run("seed_pair_win_rates"), [(1, 2, 2, 1, 0.5, 4.0), (2, 3, 1, 0, 0.0, -10.0)]
    )


def test_incomplete_matchups_count_missing_predictors(run):
    # Team 4 is missing its conference and seed, and therefore the seed difference. Team 5 is
    # missing its conference, its conference flag, and the differences in conference wins and in
    # all 67 features.
    assert_rows_equal(
        run("incomplete_matchups"),
        [
            (14, 2012, 3, True, False, True, False),
            (15, 2012, 70, False, True, False, False),
        ],
    )


def test_model_agreement_uses_only_games_scored_by_both_models(run):
    assert_rows_equal(run("model_agreement"), [("a", "b", 2, 1, 0, 1, (0.2 + 0.6) / 2)])


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(run):
    assert_rows_equal(
        run("forecast_calibration").drop("setting"),
        [
            ("a", 3, 2, 0.325, 0.5),
            ("a", 9, 1, 1.0, 0.0),
            ("b", 1, 1, 0.1, 0.0),
            ("b", 9, 1, 0.95, 1.0),
        ],
    )


def test_design_matrix_drops_zeros_and_reference_levels(run):
    assert_rows_equal(
        run("design_matrix").where("feature LIKE '%=%' OR feature = 'diff_seed'"),
        [
            (11, "first_conf_abbrev=sec", 1.0),
            (11, "diff_seed", 1.0),
            (12, "diff_seed", 1.0),
        ],
    )


def test_design_matrix_allows_cardinality_above_max_levels(run):
    level = F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVELS)).cast("array<string>"))
    model_df = (
        run("model_frame").where("game_id = 11").withColumn("first_conf_abbrev", level)
    )
    assert design_matrix(model_df).where("feature LIKE '%=%'").count() == MAX_LEVELS


def test_scaling_uses_sample_standard_deviation(run):
    assert_rows_equal(
        run("numeric_matrix").where("feature IN ('diff_seed', 'first_seed')"),
        [
            (11, "diff_seed", 1.0, 3**-0.5),
            (12, "diff_seed", 1.0, 3**-0.5),
            (13, "diff_seed", 0.0, -2 * 3**-0.5),
            *[(game_id, "first_seed", 2.0, 0.0) for game_id in (11, 12, 13)],
        ],
    )


def test_constant_predictor_has_null_correlation(run):
    predictor_b_filter = (
        "predictor_b IN ('first_power_conf', 'first_seed', 'second_seed')"
    )
    correlations_df = run("predictor_correlations").where(
        f"predictor_a = 'diff_seed' AND {predictor_b_filter}"
    )
    assert_rows_equal(
        correlations_df.drop("predictor_a"),
        [
            ("first_power_conf", 3, 0.5),
            ("first_seed", 3, None),
            ("second_seed", 3, -1.0),
        ],
    )
