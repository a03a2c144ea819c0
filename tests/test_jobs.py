"""End-to-end job tests, from input directories to written outputs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rimcast import cli
from rimcast.jobs import audit, ingest, score
from rimcast.jobs.cross_validate import out_of_fold_predictions
from rimcast.jobs.maintain import GameStore, SeasonStatsStore
from rimcast.jobs.train import train_and_save
from rimcast.models.boosting import GradientBoosting
from rimcast.models.mllib import DecisionTree
from rimcast.operators.matchups import labelled_games, parse_matchups
from rimcast.operators.profiles import team_season_stats
from rimcast.sources.csv_files import write_csv
from rimcast.sources.tables import Tables
from tests.helpers import (
    NOON,
    assert_rows_equal,
    make_correction,
    make_game,
    make_result_line,
    collect_rows,
    run_named_query,
    table,
)


def read_csv_folder(folder: Path) -> pd.DataFrame:
    files = sorted(folder.glob("*.csv"))
    parts = (pd.read_csv(file, float_precision="round_trip") for file in files)
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory) -> Path:
    """Publish the small tables as a base CSV snapshot and a newer one."""
    output_dir = tmp_path_factory.mktemp("published")
    tables = Tables(spark, small_dir)
    ingest.publish_snapshots(
        tables, f"{output_dir}/base data", f"{output_dir}/newer data"
    )
    write_csv(tables["tourney_games"], f"{output_dir}/base data/tourney_games.csv")
    write_csv(
        tables["candidate_matchups"], f"{output_dir}/newer data/candidate_matchups.csv"
    )
    return output_dir


def test_past_tournament_predictions_are_accurate_without_data_leakage(
    spark, history, medium_dir, tmp_path
):
    games_df = history.tables["tourney_games"]
    scored_df = score.score_past_tournaments(
        history.tables, str(tmp_path), seasons=[2011, 2017]
    )
    matchups = (
        run_named_query("all_matchups", medium_dir)
        .filter("season IN (2011, 2017)")
        .df()
    )
    assert sorted(read_csv_folder(tmp_path / "submission").ID) == sorted(matchups.id)
    assert_rows_equal(
        scored_df.where("season = 2011").select("train_rows", "pred").distinct(),
        [(0, None)],
    )

    outcomes_df = labelled_games(games_df).selectExpr(
        "season",
        "second_team AS first_team",
        "first_team AS second_team",
        "label = 0 AS won",
    )
    by_season = (
        scored_df.join(outcomes_df, outcomes_df.columns[:3]).dropna().groupBy("season")
    )
    metrics = [
        "count(*)",
        "avg(-ln(if(won, pred, 1 - pred)))",
        "avg(int((pred > 0.5) = won))",
    ]
    [expected] = collect_rows(by_season.agg(*map(F.expr, metrics)))
    [actual] = audit.run_backtest(history, seasons=[2011, 2017]).collect()
    assert (
        actual.season,
        actual.games,
        actual.log_loss,
        actual.accuracy,
    ) == pytest.approx(expected)
    assert actual.accuracy > 0.6 and actual.seed_accuracy > 0.6

    games_df.where("season < 2017").write.parquet(
        f"{tmp_path}/blind/tourney_games.parquet"
    )
    truncated_tables = Tables(spark, tmp_path / "blind", medium_dir)
    rescored_df = score.score_past_tournaments(
        truncated_tables, str(tmp_path), seasons=[2017]
    )
    assert_rows_equal(rescored_df, collect_rows(scored_df.where("season = 2017")))


def test_bracket_probabilities_match_pairwise_predictions(history, tmp_path):
    picks_df = score.fill_brackets(history.tables)
    scored_df = score.score_past_tournaments(
        history.tables, str(tmp_path), seasons=[2018]
    )
    join_keys = ["first_team", "second_team"]
    expected = collect_rows(
        scored_df.join(picks_df, join_keys, "semi").select(*join_keys, "pred")
    )
    assert len(expected) > 50
    assert_rows_equal(picks_df.select(*join_keys, "pred"), expected)


def test_cross_validation_resumes_only_unfinished_folds(history, tmp_path):
    remaining_fits = []

    @dataclass(frozen=True)
    class FitLimitedTree(DecisionTree):
        def fit(self, train, setting=None):
            remaining_fits.pop()
            return super().fit(train, setting)

    def run(subdir, fits, frame=history.frame):
        remaining_fits[:] = [True] * fits
        result = out_of_fold_predictions(
            frame, FitLimitedTree(), f"{tmp_path}/{subdir}", folds=3
        )
        assert not remaining_fits
        assert result.columns[:5] == ["game_id", "label", "fold", "prediction", "pred"]
        return result

    with pytest.raises(IndexError):
        run("stopped", fits=2)
    uninterrupted_rows = collect_rows(run("unbroken", fits=3))
    assert len(uninterrupted_rows) == history.frame.count()
    assert_rows_equal(run("stopped", fits=1), uninterrupted_rows)
    run("stopped", fits=3, frame=history.frame.where("season > 2011"))


def test_ingest_loads_raw_files_and_overwrites_outputs_on_rerun(spark, tmp_path):
    raw_dir = tmp_path / "desk 1"
    raw_dir.mkdir()
    (raw_dir / "results.csv").write_text(
        "\n".join(["header", make_result_line(), "1,2", make_result_line()])
    )
    for _ in range(2):
        cli.main(["ingest", "--input", str(raw_dir), "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/games").select("w_score"), [(70,), (70,)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows_equal(
        quarantine_df.select("line_no", "line", "reason"), [(3, "1,2", "field_count")]
    )


def test_otherwise_valid_duplicate_games_are_accepted_and_deduplicated(spark, tmp_path):
    rows = [
        make_game(1, 1, 2),
        make_game(1, 1, 2),
        make_game(2, 1, 2),
        make_game(3, 4, 4),
        make_game(3, 4, 4),
    ]
    ingest.validate_box_scores(table(spark, "regular_games", rows), str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sound").select("game_id"), [(1,), (2,)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "game_id", "broken_rules"
    )
    assert_rows_equal(quarantine_df, [(3, ["repeated", "self_game"])])


def test_corrections_are_idempotent_and_can_arrive_out_of_order(spark, tmp_path):
    store = GameStore(spark, str(tmp_path))
    games_df = table(
        spark,
        "regular_games",
        [make_game(1, 1, 2), make_game(2, 3, 4), make_game(3, 5, 6)],
    )
    next_day = NOON + timedelta(days=1)
    newer = [
        make_correction(1, 1, 2, 1, issued_at=next_day),
        make_correction(2, 2, 3, 4, issued_at=next_day, voided=True),
    ]
    older = [
        make_correction(3, 1, 9, 9),
        make_correction(4, 2, 9, 9),
        make_correction(5, 4, 7, 8),
    ]
    for batch in (newer, older, newer + older):
        store.create(games_df)
        store.correct(table(spark, "game_corrections", batch))
    assert store.table.version() == 2
    current_df = store.read().select("game_id", "correction_id", "w_team_id")
    assert_rows_equal(current_df, [(1, 1, 2), (3, None, 5), (4, 5, 7)])


def test_refresh_is_idempotent_and_upserts_only_changed_teams(spark, tmp_path):
    base_games = [make_game(i, 1, 2, w_blk=None) for i in range(31)] + [
        make_game(40, 3, 4)
    ]
    new_games = [make_game(50, 1, 5, w_score=71)]
    store = SeasonStatsStore(spark, str(tmp_path))
    for _ in range(2):
        store.create(table(spark, "regular_games", base_games))
        store.refresh(table(spark, "regular_games", new_games), snapshot=2)

    expected_df = team_season_stats(
        table(spark, "regular_games", base_games + new_games)
    )
    assert_rows_equal(store.read().drop("change"), collect_rows(expected_df))
    written_df = spark.read.parquet(str(max(tmp_path.iterdir())))
    assert_rows_equal(
        written_df.select("team_id", "change"), [(1, "updated"), (5, "inserted")]
    )


def test_snapshots_apply_exactly_once_in_any_order_and_across_compaction(
    spark, tmp_path
):
    snapshots = {
        1: [make_game(1, 1, 2)],
        2: [make_game(2, 2, 3)],
        3: [make_game(3, 3, 1)],
        4: [],
    }
    SeasonStatsStore(spark, str(tmp_path)).create(
        table(spark, "regular_games", snapshots[1])
    )
    for snapshot in (3, 2, 4, 3, 2, 1):
        store = SeasonStatsStore(spark, str(tmp_path))
        store.table.compact_after = 2
        store.refresh(table(spark, "regular_games", snapshots[snapshot]), snapshot)
    assert store.snapshots() == [1, 3, 2, 4]
    expected_df = team_season_stats(
        table(spark, "regular_games", sum(snapshots.values(), []))
    )
    assert_rows_equal(store.read().drop("change"), collect_rows(expected_df))
