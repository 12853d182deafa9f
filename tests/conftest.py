import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import SparkSession

from tests import orchard
from tests.support import session_settings, write_tables
from tracktally.settings import (
    MAX_BROADCAST_ROWS_CONF,
    MAX_GROUP_ROWS_CONF,
    MAX_MLLIB_ROWS_CONF,
    MAX_RECORDING_ROWS_CONF,
)

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tracktally-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_tables():
    return orchard.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    """Write the small edge-case input tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def tiny_limits(spark):
    """Lower the per-task and broadcast limits to a few rows and disable auto-broadcast joins."""
    limits = {
        MAX_GROUP_ROWS_CONF: "8",
        MAX_RECORDING_ROWS_CONF: "8",
        MAX_BROADCAST_ROWS_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture
def without_mllib(spark, monkeypatch):
    """Set the row limit for MLlib's cache to zero, and fail if training still uses MLlib."""
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    with session_settings(spark, {MAX_MLLIB_ROWS_CONF: "0"}):
        yield
