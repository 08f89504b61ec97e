"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark config options and restore their values after the test."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        spark.conf.set(key, value)


def get_tables_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(get_tables_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    tables_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(sample_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
