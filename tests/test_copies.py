"""Tests that duplicate and corrected games are found without a full aggregation or sort."""

from __future__ import annotations

from collections import Counter

import pytest

from rimcast.jobs.maintain import GameStore
from rimcast.operators.copies import count_copies
from rimcast.operators.corrections import initial_ledger
from rimcast.operators.quality import check_box_scores
from rimcast.sources import frames
from tests.helpers import (
    assert_rows_equal,
    configured,
    make_correction,
    final_plan,
    make_game,
    table,
)

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
GAMES = [
    make_game(1, 10, 11),
    make_game(1, 10, 11),
    make_game(2, 12, 13),
    make_game(3, 14, 14),
]


def corrected_games(spark, path):
    store = GameStore(spark, str(path))
    store.create(table(spark, "regular_games", GAMES))
    store.correct(table(spark, "game_corrections", [make_correction(7, 2, 13, 12)]))
    return store


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_duplicates_are_counted_by_full_row_regardless_of_key(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_KEYS", most_broadcast)
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "a"),
        *[(None, None), (3, "c")] * 3,
    ]
    counts_df = count_copies(
        frames.create_small_df(spark, rows, "id bigint, value string"), "id"
    )
    assert Counter(map(tuple, counts_df.collect())) == {
        (*r, n): 1 for r, n in Counter(rows).items()
    }


def test_game_store_avoids_full_aggregation_and_sort(spark, tmp_path):
    with configured(spark, NO_AUTOMATIC_BROADCASTS):
        ledger_plan = final_plan(initial_ledger(table(spark, "regular_games", GAMES)))
        assert ledger_plan.rindex("Aggregate") < ledger_plan.index("LeftSemi")
        games_df = (
            corrected_games(spark, tmp_path).read().select("game_id", "w_team_id")
        )
        assert "SortMergeJoin" not in final_plan(games_df)
    assert_rows_equal(games_df, [(1, 10), (2, 13), (3, 14)])


def test_corrected_since_avoids_shuffle_joins(spark, tmp_path):
    with configured(spark, NO_AUTOMATIC_BROADCASTS):
        changed_df = (
            corrected_games(spark, tmp_path)
            .corrected_since(0)
            .select("game_id", "w_team_id")
        )
        plan = final_plan(changed_df)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert_rows_equal(changed_df, [(2, 12), (2, 13)])


def test_only_box_scores_with_duplicate_ids_are_aggregated(spark):
    checked_df = check_box_scores(table(spark, "regular_games", GAMES))
    plan = final_plan(checked_df)
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")
    expected = [(1, 2, ["repeated"]), (2, 1, []), (3, 1, ["self_game"])]
    assert_rows_equal(checked_df.select("game_id", "copies", "broken_rules"), expected)
