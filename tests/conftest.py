"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from monthwise import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        os.environ.get("TEST_SPARK_MASTER", "local[*]"),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Thousands of tiny jobs gain nothing from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def data_dir(request):
    """Resolve the data directory fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def large_data_plans(spark):
    """Force small inputs to use the query plans intended for large datasets."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
