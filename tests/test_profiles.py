"""Tests for team profiles and matchup features, using small hand-computed examples."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rimcast.functions.boxscore import rounded_mean
from rimcast.functions.columns import flat_names, flatten
from rimcast.operators import matchups, predictors, profiles, standings
from rimcast.operators.profiles import FEATURE_ARRAYS, FEATURE_COLUMNS
from rimcast.operators.ratings import adjusted_margins
from tests.helpers import assert_rows_equal, entry, make_game, collect_rows, table

STAT_NAMES = "score fgm fga fgm3 fga3 ftm fta tov stl".split()


def make_box_score(side, *values):
    return {
        f"{side}_{name}": value for name, value in zip(STAT_NAMES, values, strict=True)
    }


@pytest.fixture
def three_games(spark):
    rows = [
        make_game(1, 1, 2)
        | make_box_score("w", 70, 25, 50, 5, 15, 15, 20, 10, 8)
        | make_box_score("l", 60, 22, 55, 6, 20, 10, 16, 14, 5),
        make_game(2, 3, 1)
        | make_box_score("w", 80, 30, 60, 8, 20, 12, 15, 9, 7)
        | make_box_score("l", 75, 27, 70, 7, 25, 14, 20, 12, 6),
        make_game(3, 2, 3, winner_loc="A")
        | make_box_score("w", 65, 24, 45, 4, 10, 13, 14, 11, 9)
        | make_box_score("l", 64, 28, 65, 8, 20, 0, 0, 15, 4),
    ]
    return table(spark, "regular_games", rows)


def test_there_are_67_features_and_75_predictors():
    assert len(set(flat_names(FEATURE_COLUMNS, FEATURE_ARRAYS))) == 67
    assert (
        len({*predictors.NUMERIC_PREDICTORS, *predictors.CATEGORICAL_PREDICTORS}) == 75
    )
    assert predictors.PREDICTOR_ARRAYS["diff_means"][14] == "diff_score_margin_mean"


def test_team_season_stats_match_expected_values(three_games):
    stats_df = flatten(profiles.team_season_stats(three_games), FEATURE_ARRAYS).select(
        *("team_id", "score_mean", "score_margin_mean", "venue_index_sum"),
        *("fg_pct", "fg3_pct", "ft_pct", "net_takeaways"),
    )
    assert_rows_equal(
        stats_df,
        [
            (1, 72.5, 2.5, -2, 52 / 120, 12 / 40, 29 / 40, -4.0),
            (2, 62.5, -4.5, 0, 46 / 100, 10 / 30, 23 / 30, -5.5),
            (3, 72.0, 2.0, 0, 58 / 125, 16 / 40, 12 / 15, -6.5),
        ],
    )


def test_unknown_values_give_zero_sum_and_null_mean_and_rate(spark):
    games_df = table(
        spark, "regular_games", [make_game(1, 1, 2, w_fta=None, winner_loc="h")]
    )
    stats_df = flatten(profiles.team_season_stats(games_df), FEATURE_ARRAYS).where(
        "team_id = 1"
    )
    result_df = stats_df.select(
        "fta_sum", "fta_mean", "ft_pct", "venue_index_sum", "venue_index_mean"
    )
    assert_rows_equal(result_df, [(0, None, None, 0, None)])


def test_rounded_mean_uses_exact_half_even_rounding(spark):
    fractions_df = spark.range(1, 1601).selectExpr(
        "id AS n", "explode(sequence(-9, 9)) AS k"
    )
    fractions_df = fractions_df.withColumn("k", F.expr("k + if(k % 2 = 0, 0, 73 * n)"))
    for n, k, mean in collect_rows(
        fractions_df.select("*", rounded_mean(F.col("k"), F.col("n")))
    ):
        assert repr(mean) == repr(float(round(Fraction(k, n), 4)))


def test_contest_profiles_supports_custom_schema(spark):
    bouts_df = spark.createDataFrame(
        [(3, "ann", "light", 5, "bo", 1.5, 9), (None, "bo", "light", 2, "ann", 2.5, 9)],
        "`b.jabs` int, `a.name` string, class string, `a.jabs` int, `b.name` string,"
        " `a.jab speed` double, `b.hooks` int",
    )
    result_df = profiles.contest_profiles(
        bouts_df, "JAB", ["class"], winner="a.", loser="b.", contestant="name"
    )
    assert result_df.columns[4:] == [
        "jabs_mean",
        "jabs_sum",
        "jabs_margin_mean",
        "jabs_margin_sum",
    ]
    assert_rows_equal(
        result_df,
        [
            ("light", "ann", 2, 1, 5.0, 5, 2.0, 2),
            ("light", "bo", 2, 1, 2.5, 5, -2.0, -2),
        ],
    )


def test_stat_selection_by_position_matches_pattern_regardless_of_column_order(
    three_games,
):
    by_position_df = profiles.contest_profiles(
        three_games, profiles.shared_stats(three_games)[1:5]
    )
    by_pattern_df = profiles.contest_profiles(
        three_games.select(three_games.columns[::-1]), "FG"
    )
    assert sorted(by_position_df.columns) == sorted(by_pattern_df.columns)
    assert_rows_equal(
        by_position_df, collect_rows(by_pattern_df.select(by_position_df.columns))
    )


def test_reversed_matchup_negates_difference_features(spark, three_games):
    empty_tables = {
        name: table(spark, name, []) for name in ("conf_games", "team_conferences")
    }
    entries_df = table(spark, "tourney_entries", [entry(1, "W01"), entry(2, "Z16a")])
    team_features_df = matchups.team_features(
        profiles.team_profiles(three_games, **empty_tables), entries_df
    )
    labelled_df = matchups.labelled_games(
        table(spark, "tourney_games", [make_game(1, 1, 2)])
    )
    candidate_rows = [
        ("2012_2_1", 2),
        ("2012_1_2", 2),
        ("2012_3_1", 2),
        ("2012_1_3", 2),
    ]
    candidates_df = matchups.parse_matchups(
        table(spark, "candidate_matchups", candidate_rows)
    )
    diff_columns = [
        name for name in predictors.NUMERIC_PREDICTORS if name.startswith("diff_")
    ]

    def collect_diff_features(pairs_df):
        features_df = matchups.matchup_features(
            pairs_df, team_features_df, entered_only=True
        )
        rows = flatten(features_df, predictors.PREDICTOR_ARRAYS).collect()
        return {
            (r.first_team, r.second_team): [r[name] for name in diff_columns]
            for r in rows
        }

    candidate_diffs = collect_diff_features(candidates_df)
    assert set(candidate_diffs) == {(2, 1), (1, 2), (1, 3)}
    assert collect_diff_features(labelled_df) == {(2, 1): candidate_diffs[2, 1]}
    assert candidate_diffs[1, 2] == [-value for value in candidate_diffs[2, 1]]


def test_ratings_with_salted_hot_key_match_reference_implementation(spark):
    rng = random.Random(1)
    results = [(team, 0, rng.randrange(30)) for team in range(1, 21)]
    results += [(*rng.sample(range(1, 21), 2), rng.randrange(30)) for _ in range(40)]
    rows = [
        make_game(i, w, l, w_score=60 + margin)
        for i, (w, l, margin) in enumerate(results)
    ]
    rows += [make_game(-1, 5, 5), make_game(-2, 5, 99, l_score=None)]

    schedule = {team: [] for team in range(21)}
    for winner, loser, margin in results:
        schedule[winner].append((loser, margin))
        schedule[loser].append((winner, -margin))
    expected = dict.fromkeys(schedule, 0.0)
    for _ in range(6):
        expected = {
            team: (
                expected[team]
                + sum(margin + expected[opponent] for opponent, margin in games)
                / len(games)
            )
            / 2
            for team, games in schedule.items()
        }

    ratings_df = adjusted_margins(
        table(spark, "regular_games", rows), steps=6, opponents_per_slice=3
    )
    assert_rows_equal(ratings_df.select("team_id", "rating"), expected.items())


def test_opponent_estimates_ignore_rematches_and_self_games(spark):
    games_df = spark.range(60_000).selectExpr(
        "0L AS w_team_id", "id % 20000 AS l_team_id"
    )
    self_game_df = spark.sql("SELECT -1L AS w_team_id, -1L AS l_team_id")
    estimates_df = standings.distinct_opponents(games_df.union(self_game_df))
    counts_by_team = {team: counts for team, *counts in collect_rows(estimates_df)}
    assert counts_by_team.pop(0) == [60_003, pytest.approx(19_999, rel=0.03)]
    assert counts_by_team.pop(-1) == [2, 0]
    assert list(counts_by_team.values()) == [[3, 1]] * 19_999


def test_approximate_quartiles_are_within_one_percent_rank_error(history):
    stats_df = profiles.team_season_stats(history.tables["regular_games"])
    stats_df = stats_df.withColumns(
        {"season": F.col("season") % 2, "ft_pct": F.lit(None).cast("double")}
    )
    stats_pdf = flatten(stats_df, FEATURE_ARRAYS).toArrow().to_pandas()
    quartile_rows = standings.profile_quartiles(stats_df).collect()
    assert len(quartile_rows) == 2 * 67
    for row in quartile_rows:
        values = stats_pdf.loc[stats_pdf.season == row.season, row.feature].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert row[3:] == (None,) * 5
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for quantile, value in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (values == value).any()
            assert (values < value).mean() <= quantile + 0.01
            assert (values <= value).mean() >= quantile - 0.01
