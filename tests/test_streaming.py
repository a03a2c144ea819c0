"""Tests that streaming queries recover from worst-case failures without data loss or duplicates."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from rimcast.sources.keyed_table import KeyedTable
from rimcast.sources.schemas import SCHEMAS
from rimcast.sources.tables import Tables
from rimcast.streaming import corrections, forecasts, results
from rimcast.streaming.feeds import (
    run_available_now,
    read_parquet_stream,
    replay_table,
    build_checkpointed_writer,
)
from tests.helpers import (
    NOON,
    assert_rows_equal,
    make_correction,
    write_stream_input,
    make_game,
    make_result_line,
    run_with_restarts,
    table,
)


def test_lines_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    batches = [
        [(1, "a", 1, "header"), (2, "a", 2, make_result_line()), (3, "a", 3, "")],
        [(4, "a", 4, make_result_line()), (5, "a", 5, make_result_line(season="NA"))],
    ]
    output_dir = run_with_restarts(
        spark, tmp_path, "result_lines", batches, results.ingest_lines
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/games").select("line_id"), [(2,), (4,)]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "line_no", "reason"
    )
    assert_rows_equal(quarantine_df, [(3, "blank"), (5, "missing_key")])


def test_deduplicates_games_without_dropping_late_data(spark, tmp_path):
    late_game = make_game(3, 1, 2, reported_at=NOON - timedelta(days=4000))
    batches = [
        [make_game(1, 1, 2)] * 30_000 + [make_game(2, 1, 2)],
        [make_game(1, 1, 2), late_game],
    ]
    output_dir = run_with_restarts(
        spark, tmp_path, "regular_games", batches, results.unique_games
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/games").select("game_id"), [(1,), (2,), (3,)]
    )


def test_team_records_count_each_row_exactly_once(spark, tmp_path):
    batches = [
        [make_game(1, 1, 2), make_game(2, 3, 4)],
        [make_game(1, 1, 2), make_game(3, 2, 1, w_score=None)],
    ]
    output_dir = run_with_restarts(
        spark, tmp_path, "regular_games", batches, results.live_records
    )
    records_df = results.records_table(spark, output_dir).read()
    assert_rows_equal(
        records_df.select("team_id", "games", "wins", "score_margin_mean"),
        [(1, 3, 2, 10.0), (2, 3, 1, -10.0), (3, 1, 1, 10.0), (4, 1, 0, -10.0)],
    )


def test_late_game_updates_daily_totals(spark, tmp_path):
    seasons_df = table(spark, "seasons", [{"season": 2012, "day_zero": "1/4/2012"}])
    late_game = make_game(
        2, 3, 4, winner_loc="A", reported_at=NOON + timedelta(hours=12)
    )
    output_dir = run_with_restarts(
        spark,
        tmp_path,
        "regular_games",
        [[make_game(1, 1, 2)], [late_game]],
        lambda stream_df, output_dir: results.build_daily_games_writer(
            stream_df, seasons_df, output_dir
        ),
    )
    daily_totals_df = results.daily_totals_table(spark, output_dir).read()
    assert_rows_equal(daily_totals_df, [(2012, 10, date(2012, 1, 14), 2, 1, 260, 1)])


def test_scoreboard_deduplicates_forecasts(spark, tmp_path):
    games_df = table(spark, "tourney_games", [make_game(1, 2, 1), make_game(2, 1, 2)])
    batches = [
        [(1, "a", 1, 1, 0.8), (9, "a", 1, 1, 0.8), (1, "b", 1, 1, 7.0)],
        [(1, "a", 1, 1, 0.8), (2, "a", 1, 1, 0.6)],
    ]
    output_dir = run_with_restarts(
        spark,
        tmp_path,
        "forecasts",
        batches,
        lambda stream_df, output_dir: forecasts.build_scoreboard_writer(
            stream_df, games_df, output_dir
        ),
    )
    scoreboard_df = forecasts.scoreboard_table(spark, output_dir).read()
    assert_rows_equal(
        scoreboard_df, [("a", 1, 3, 2, 0.5, 0.2), ("b", 1, 1, 0, None, None)]
    )


def test_corrections_retract_superseded_results_regardless_of_arrival_order(
    spark, tmp_path
):
    games_df = table(
        spark,
        "regular_games",
        [make_game(1, 1, 2), make_game(2, 3, 4), make_game(3, 5, 6)] * 2,
    )
    later = NOON + timedelta(hours=1)
    batches = [
        [
            make_correction(1, 1, 2, 1, issued_at=later),
            make_correction(2, 2, 3, 4, issued_at=later, voided=True),
            make_correction(3, 3, 5, 6, voided=True),
        ],
        [
            make_correction(4, 1, 7, 8),
            make_correction(5, 2, 3, 4),
            make_correction(6, 3, 5, 1, season=2013),
        ],
    ]
    output_dir = run_with_restarts(
        spark,
        tmp_path,
        "game_corrections",
        batches,
        lambda stream_df, output_dir: corrections.build_corrected_records_writer(
            games_df, stream_df, output_dir
        ),
    )
    assert_rows_equal(
        results.records_table(spark, output_dir).read(),
        [
            (2012, 1, 0, 1, -10),
            (2012, 2, 1, 0, 10),
            (2013, 5, 1, 0, 10),
            (2013, 1, 0, 1, -10),
        ],
    )


def test_failure_between_ledger_and_records_merges_loses_no_corrections(
    spark, tmp_path, monkeypatch
):
    games_df = table(spark, "regular_games", [make_game(1, 1, 2)])
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")
    write_stream_input(input_dir, "game_corrections", [make_correction(1, 1, 3, 1)])
    stream_df = read_parquet_stream(spark, str(input_dir), SCHEMAS["game_corrections"])
    original_merge = KeyedTable.merge

    def fail_on_records_merge(self, changes, version, delete=None):
        if self.folder.endswith("records") and version:
            raise RuntimeError("stopped")
        original_merge(self, changes, version, delete)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(KeyedTable, "merge", fail_on_records_merge)
        run_available_now(
            corrections.build_corrected_records_writer(games_df, stream_df, output_dir)
        )
    run_available_now(
        corrections.build_corrected_records_writer(games_df, stream_df, output_dir)
    )
    records_df = results.records_table(spark, output_dir).read()
    assert_rows_equal(records_df, [(2012, 1, 0, 1, -10), (2012, 3, 1, 0, 10)])


@pytest.mark.parametrize(("files", "copied"), [(1, True), (6, False)])
def test_backfill_runs_in_multiple_batches_and_copies_only_when_needed(
    spark, tmp_path, files, copied
):
    for file_index in range(files):
        teams = [{"team_id": team} for team in range(file_index, 60, files)]
        write_stream_input(tmp_path / "teams.parquet", "teams", teams)
    stream_df = replay_table(Tables(spark, tmp_path), "teams", str(tmp_path / "spare"))
    batch_sizes = []
    writer = build_checkpointed_writer(stream_df, str(tmp_path))
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [20, 20, 20] and (tmp_path / "spare").exists() == copied
