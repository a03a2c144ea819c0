"""Tests for the bracket operators against a plain Python reference implementation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rimcast.operators.brackets import bracket_slots, pick_brackets, title_odds
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, entry, table


def make_seed_codes(region_size, play_ins=()):
    base_codes = [
        f"{region}{rank:02}" for region in "WXYZ" for rank in range(1, region_size + 1)
    ]
    return [
        c + suffix
        for c in base_codes
        for suffix in (("a", "b") if c in play_ins else ("",))
    ]


LEAGUES = {
    1: make_seed_codes(4, ["W01", "Z04"]),
    2: make_seed_codes(8),
    3: make_seed_codes(16, ["W16", "X11", "X12", "Y16"]),
}
MALFORMED_LEAGUES = {
    4: make_seed_codes(4)[1:],
    5: [*make_seed_codes(4), None],
    6: [*make_seed_codes(4), "W01"],
    7: [*make_seed_codes(4)[1:], "W01a"],
    8: [*make_seed_codes(4)[1:], "W01a", "W01a"],
    9: [*make_seed_codes(4)[1:], "W00"],
    10: [*make_seed_codes(4)[1:], "W01\n"],
    11: [*make_seed_codes(4)[1:], "w01"],
    12: [*make_seed_codes(4), "W01b"],
    13: make_seed_codes(2),
    14: make_seed_codes(5),
}
TEAMS = {
    league: dict(
        zip(random.Random(league).sample(range(100), len(codes)), codes, strict=True)
    )
    for league, codes in (LEAGUES | MALFORMED_LEAGUES).items()
}


@pytest.fixture
def slots(spark):
    rows = [
        entry(100 * league + team, code, league_id=league)
        for league, teams in TEAMS.items()
        for team, code in teams.items()
    ]
    return bracket_slots(table(spark, "tourney_entries", rows + rows[:9]))


def simulate_bracket(league, make_entrant, play_game):
    """Return the region winners, finalists and champion, with ``play_game`` deciding each game."""
    by_code = {
        code: make_entrant(100 * league + team) for team, code in TEAMS[league].items()
    }
    for code in [code for code in by_code if code.endswith("a")]:
        by_code[code[:3]] = play_game(by_code.pop(code), by_code.pop(code[:3] + "b"), 0)
    size, round_num = len(by_code) // 4, 1
    while size > 1:
        for region in "WXYZ":
            for rank in range(1, size // 2 + 1):
                high_seed = f"{region}{rank:02}"
                low_seed = f"{region}{size + 1 - rank:02}"
                by_code[high_seed] = play_game(
                    by_code[high_seed], by_code[low_seed], round_num
                )
        size, round_num = size // 2, round_num + 1
    w, x, y, z = (by_code[f"{region}01"] for region in "WXYZ")
    finalists = [play_game(w, x, round_num), play_game(y, z, round_num)]
    return [w, x, y, z], finalists, [play_game(*finalists, round_num + 1)]


def test_title_odds_are_exact_and_exclude_malformed_brackets(spark, slots):
    strength = {team: 12 * math.sin(team) for team in range(100, 400) if team % 7}

    def play_game(left, right, _):
        def win_prob(a, b):
            return 1 / (1 + math.exp((strength.get(b, 0) - strength.get(a, 0)) / 10))

        return {
            team: odds
            * sum(p * win_prob(team, opponent) for opponent, p in opponents.items())
            for side, opponents in [(left, right), (right, left)]
            for team, odds in side.items()
        }

    expected = []
    for league in LEAGUES:
        stages = simulate_bracket(league, lambda team: {team: 1.0}, play_game)
        odds = [
            {team: p for side in stage for team, p in side.items()} for stage in stages
        ]
        expected += [
            (2012, team, league, *[stage[team] for stage in odds]) for team in odds[0]
        ]

    rows = [(2012, team, strength.get(team)) for team in range(100, 400) if team % 14]
    strengths_df = create_small_df(
        spark, rows, "season int, team_id bigint, strength double"
    )
    assert_rows_equal(title_odds(slots, strengths_df), expected)


def test_picks_advance_favourite_and_default_to_first_team_on_tie_or_null(slots):
    probabilities = [0.2, 0.5, None, 0.9, 0.499]

    def forecast(games_df):
        index = ((F.col("first_team") + 2 * F.col("second_team")) % 5).cast("int")
        return games_df.withColumn("pred", F.lit(probabilities)[index])

    expected = []

    def play_game(left, right, round_num):
        first, second = sorted([left, right])
        pred = probabilities[(first + 2 * second) % 5]
        pick = second if pred is not None and pred < 0.5 else first
        expected.append((2012, first // 100, round_num, first, second, pred, pick))
        return pick

    for league in LEAGUES:
        simulate_bracket(league, int, play_game)
    assert_rows_equal(pick_brackets(slots, forecast), expected)
