"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapemill.operators.groups import SEGMENT_ROWS_SETTING, TASK_ROWS_SETTING
from tapemill.session import create_session
from tapemill.sources.lake import Lake

# On tiny tables the optimizing JIT compiler uses more CPU than the tasks do, which slows down a busy machine.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = create_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the folder containing a small version of every input table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def tiny_segments(spark) -> Iterator[None]:
    """Lower the segment size so a group of a few dozen rows is treated as too large for one task."""
    spark.conf.set(SEGMENT_ROWS_SETTING, "20")
    yield
    spark.conf.unset(SEGMENT_ROWS_SETTING)


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the target number of rows per task to a few hundred."""
    spark.conf.set(TASK_ROWS_SETTING, "400")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)
