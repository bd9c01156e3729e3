"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shufflescope.session import MAX_GROUP_ROWS_CONF, session_settings
from shufflescope.streaming.launch import STATE_PARTITIONS_CONF
from tests.support import awkward
from tests.support.labs import write_data_dir

_JVM_OPTIONS = (
    "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shufflescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Reduce per-job overhead, since the suite runs thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(STATE_PARTITIONS_CONF, "2")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_lab(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lab(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_lab(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Treat any key with more than three rows as a hot key."""
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: "3"}):
        yield


@pytest.fixture(params=["stored_lab", "awkward_lab", "empty_lab"])
def lab(request):
    """Parametrize a test over the data directories. The edge-case data also exercises hot-key handling."""
    if request.param == "awkward_lab":
        request.getfixturevalue("tiny_groups")
    return request.getfixturevalue(request.param)
