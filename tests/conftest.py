"""Shared fixtures for Spark sessions, data directories and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardtally.session import build_session
from cardtally.sources.tables import Warehouse
from tests.awkward_data import generate_edge_case_tables, write_tables

# Make Spark process small inputs like large ones: many splits and partitions, no automatic
# broadcast joins, and a time zone with daylight saving.
CLUSTER_LIKE_CONF = {
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.maxPartitionNum": "6",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Reduce bookkeeping that no test uses; its overhead adds up over thousands of tiny jobs.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(
            tmp_path_factory.mktemp("shared") / "the team's folder"
        ),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table except the calendar is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {"work_calendar": generate_edge_case_tables()["work_calendar"]},
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
