"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import SparkSession

from pitboss.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in an unusual time zone to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing ten days of sample history."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate history covering the edge cases the schemas allow and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, to an input directory and returns its path."""
    return partial(write_tables, tmp_path_factory.mktemp("tables"))
