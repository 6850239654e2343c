"""Shared fixtures for Spark sessions and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import make_edge_case_rows
from tests.support.sessions import LARGE_INPUT_SETTINGS, create_session_with_settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(params=[{}, LARGE_INPUT_SETTINGS], ids=["small", "as_if_large"])
def session(spark, request):
    """Run a test twice, covering the query plans for both small and large inputs."""
    return create_session_with_settings(spark, request.param)


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in make_edge_case_rows()}
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
