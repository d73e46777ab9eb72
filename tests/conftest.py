"""Shared test fixtures for the Spark session and source data folders."""

import os
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.warehouse import Warehouse
from tests.awkward import generate_edge_case_feeds
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The same jobs run many times, so cache their generated code and share it with streaming sessions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_source(data_dir) -> str:
    """Generated feeds with a typical rate of data quality issues."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_dir) -> str:
    """Generated feeds large enough for sketches to return approximate results."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(spark, tmp_path_factory) -> str:
    """Small feeds that consist mostly of edge cases."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    """A source folder in which every feed is empty."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """A function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
