"""Shared fixtures: the Spark session, generated sample tables and a small handwritten dataset."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.session import session_settings
from tests import programme
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Toronto")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tables are tiny, so compiling code takes longer than running it.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Plan small data as if it were large: disable partition coalescing and auto-broadcast, and shrink file splits."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to the generated sample tables, which have about 1,300 learners."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def handmade(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write the ``tests.programme`` tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("handmade"), programme.TABLES)
