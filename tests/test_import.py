"""Tests for importing a publisher's CSV files, using synthetic data."""

from __future__ import annotations

import gzip

import pytest

from rimcast.cli import main
from rimcast.jobs.ingest import import_files
from rimcast.operators.quality import profile_values
from rimcast.sources.frames import create_small_df
from rimcast.sources.tables import Tables
from tests.helpers import assert_rows_equal, configured

HEADER_MAPPING = {"Club No.": "team_id", "Club": "team_name"}
HEADER = "Club No.,Club,first_season,last_season\n"


def import_teams(spark, tmp_path, *paths):
    files = {"teams": [str(path) for path in paths]}
    return import_files(spark, files, HEADER_MAPPING, str(tmp_path / "typed tables"))[
        "teams"
    ]


def test_import_uses_per_file_headers_and_preserves_values(spark, tmp_path):
    (input_dir := tmp_path / "new files").mkdir()
    csv_path = input_dir / "a+b [1].csv"
    gzip_path = input_dir / "100% more.csv.gz"
    csv_path.write_text(
        f'\ufeff{HEADER}1," é, ""x""\ny ",2011,NA\n2,,,2012\n3,NA,1,2\n4,\\NA,1,2\n'
    )
    reordered = 'last_season,note,first_season,"Club",Club No.\r\n2018,n,2017,"",5\r\n'
    gzip_path.write_bytes(gzip.compress(reordered.encode()))
    (input_dir / "none.csv").write_text(HEADER)
    teams = [
        (1, ' é, "x"\ny ', 2011, None),
        (2, "", None, 2012),
        (3, None, 1, 2),
        (4, "\\NA", 1, 2),
        (5, "", 2017, 2018),
    ]
    source_counts_df = (
        import_teams(spark, tmp_path, input_dir).groupBy("source_file").count()
    )
    assert_rows_equal(
        source_counts_df, [(f"file:{csv_path}", 4), (f"file:{gzip_path}", 1)]
    )
    assert_rows_equal(Tables(spark, tmp_path / "typed tables")["teams"], teams)


def test_header_is_skipped_once_when_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "pairs").write_text(
        "stage,ID\n" + "".join(f"2,{n}\n" for n in range(500))
    )
    args = ["--file", "candidate_matchups", "pairs", "--heading", "ID", "id"]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        main(
            [
                "import",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                *args,
            ]
        )
    imported_df = Tables(spark, tmp_path / "out")["candidate_matchups"]
    assert_rows_equal(imported_df, [(str(n), 2) for n in range(500)])


def test_rerun_overwrites_table_unless_a_column_is_missing(spark, tmp_path):
    for name, text in {"old": "1,a,1,2\n", "new": "2,b,1,2\n"}.items():
        (tmp_path / name).write_text(HEADER + text)
        import_teams(spark, tmp_path, tmp_path / name)
    (tmp_path / "cut short.csv").write_text("Club No.,Club,first_season\n3,c,1\n")
    with pytest.raises(ValueError, match="cut short.csv lacks .* last_season"):
        import_teams(spark, tmp_path, tmp_path / "old", tmp_path / "cut short.csv")
    assert_rows_equal(
        Tables(spark, tmp_path / "typed tables")["teams"], [(2, "b", 1, 2)]
    )


@pytest.mark.parametrize(
    ("text", "teams"),
    [("", []), (HEADER, []), (HEADER + "NA,NA,1,\n" * 2, [(None, None, 1, None)] * 2)],
    ids=["no bytes", "no rows", "repeated nulls"],
)
def test_import_triggers_a_single_spark_job(spark, tmp_path, text, teams):
    (tmp_path / "clubs.csv").write_text(text)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        imported_df = import_teams(spark, tmp_path, tmp_path / "clubs.csv")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1
    written_df = spark.read.parquet(str(tmp_path / "typed tables" / "teams.parquet"))
    assert imported_df.schema == written_df.schema
    assert_rows_equal(imported_df.drop("source_file"), teams)


def test_import_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "clubs.csv").write_text(f"{HEADER}1,a,soon,2\n")
    with pytest.raises(Exception, match="clubs.csv: first_season cannot be 'soon'"):
        import_teams(spark, tmp_path, tmp_path / "clubs.csv")


def test_profiling_compares_strings_exactly_and_averages_only_integers(spark):
    rows = [
        ("a", 2**63 - 1, "1"),
        ("a", 2**63 - 1, "1 "),
        ("a", None, "1"),
        ("b", None, None),
    ]
    assert_rows_equal(
        profile_values(
            create_small_df(spark, rows, "file string, n bigint, text string"), "file"
        ),
        [
            ("a", "n", 3, 1, 1, 2.0**63),
            ("a", "text", 3, 0, 2, None),
            ("b", "n", 1, 1, 0, None),
            ("b", "text", 1, 1, 0, None),
        ],
    )
