"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from listingflow.operators.skew import GROUP_LIMIT_SETTING
from listingflow.session import build_session
from listingflow.storage.warehouse import Warehouse
from tests import odd_tables
from tests.support import collect_rows, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone; results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the small realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case input tables with nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def result_of(spark, sample_dir, odd_dir, empty_dir):
    """Return a function that gets a query's cached rows for a ``data_dir``.

    Small jobs leave cores idle, so each query runs on all three datasets concurrently.
    """

    def run_query(query, input_dir):
        return collect_rows(query(spark, input_dir))

    @cache
    def run_on_all_datasets(query):
        with ThreadPoolExecutor() as pool:
            input_dirs = (sample_dir, odd_dir, empty_dir)
            return {
                input_dir: pool.submit(run_query, query, input_dir)
                for input_dir in input_dirs
            }

    return lambda query, input_dir: run_on_all_datasets(query)[input_dir].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse backed by an empty output directory."""
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_slices(spark):
    """Treat groups of over two rows as skewed and stop AQE from coalescing their partitions."""
    settings = {
        GROUP_LIMIT_SETTING: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
