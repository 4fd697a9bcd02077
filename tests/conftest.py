"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_sources
from tests.support import configured
from turnout.operators.skew import HEAVY_KEY_ROWS_SETTING
from turnout.session import start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession in a time zone with DST, which must not affect any result."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Amsterdam",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_sources(folder)
    return str(folder)


@pytest.fixture
def split_heavy_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the heavy-key threshold so that small tables exercise the skew-handling code paths."""
    settings = {
        HEAVY_KEY_ROWS_SETTING: "25",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield
