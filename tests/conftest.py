"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartcast.session import build_session
from tests.shops import TINY_SHOP, generate_skewed_shop
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_sample_tables_dir,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large datasets."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest sample dataset."""
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a sample dataset large enough to measure model quality."""
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a ten-order dataset, small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("tiny"), **TINY_SHOP)


@pytest.fixture(scope="session")
def lopsided(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset with skewed keys and edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("lopsided"), **generate_skewed_shop())
