"""Tests for CLI commands not covered by the job tests."""

from __future__ import annotations

import pytest

from rimcast import cli
from rimcast.streaming.results import records_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    write_stream_input,
    make_game,
)


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda *args: cli.main(
        [*args, "--input", small_dir, "--output", str(tmp_path)]
    )


def test_profiles_and_query_commands_write_to_named_directories(
    spark, run, small_dir, tmp_path
):
    run("profiles")
    run("query", "seed_numbers")
    for name in ("team_profiles", "seed_numbers"):
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), name, small_dir)


def test_single_model_commands_apply_hyperparameters(spark, run, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    run("boost", "--trees", "3", "--depth", "2")
    assert_rows_equal(
        read_output("boosted_trees").selectExpr("max(tree)", "max(node)"), [(3, 3)]
    )
    run("forest", "--trees", "2", "--mtry", "5")
    assert_rows_equal(
        read_output("forest/votes").selectExpr("avg(draws)", "max(mtry)"), [(2, 5)]
    )
    run("network", "--sizes", "2", "--decays", "10")
    assert_rows_equal(
        read_output("network/networks").select("hidden_units", "decay"), [(2, 10)]
    )
    run("tree", "--cp", "0.25")
    assert_rows_equal(
        read_output("tree/pruning").selectExpr("min(cp)", "min(splits)"), [(0.25, 0)]
    )
    num_internal_nodes = read_output("tree/rules").count() // 2
    assert (
        read_output("tree/surrogates").where("rank = 0").count() == num_internal_nodes
    )


def test_stream_processes_new_files_on_each_run(spark, run, tmp_path):
    for game_id in (1, 2):
        write_stream_input(
            tmp_path / "inbox", "regular_games", [make_game(game_id, 1, 2)]
        )
        run("stream", "records", "--inbox", str(tmp_path / "inbox"))
    records_df = records_table(spark, str(tmp_path / "records")).read()
    assert_rows_equal(
        records_df.select("team_id", "wins", "losses"), [(1, 2, 0), (2, 0, 2)]
    )
