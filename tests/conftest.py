"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollforward.session import build_session
from rollforward.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables

# Force large-scale query plans on small test data: multiple tasks per stage and no automatic broadcast joins.
NO_COALESCE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a large, fractional-hour UTC offset to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    original_settings = {
        name: spark.conf.get(name) for name in NO_COALESCE_OR_BROADCAST_SETTINGS
    }
    for name, value in NO_COALESCE_OR_BROADCAST_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of sample tables large enough to evaluate models and sketches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables, extended with edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return str(output_dir)
