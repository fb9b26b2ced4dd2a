"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from scorelake.session import build_session
from scorelake.sources.lake import Lake
from tests import made_up
from tests.large_tables import large_table_paths

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a half-hour UTC offset to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a generated dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to small edge-case tables with nulls, ties, duplicates and hot keys."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Apply ``large_table_paths`` for the duration of a test."""
    with large_table_paths(spark):
        yield
