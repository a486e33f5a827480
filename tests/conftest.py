"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeworks.session import session_builder
from tests.odd_tables import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = (
        session_builder("gaugeworks-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample tables at each scale; skips the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """A directory of small fuzzed tables with nulls, ties, duplicates and malformed data."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_fuzzed_tables(data_dir, seed=1)
    return data_dir
