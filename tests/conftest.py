"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rimcast.jobs.history import History
from rimcast.session import build_session
from rimcast.sources.tables import Tables
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "rimcast-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_dir(name: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(data_root) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset plus schema-valid edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def history(spark, medium_dir) -> History:
    """Return a history of about 1,000 tournament games, enough to verify that a model learns."""
    return History(Tables(spark, medium_dir))
