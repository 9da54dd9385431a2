"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql import SparkSession

from lapwise.scaling.groups import MAX_GROUP_ROWS_SETTING
from lapwise.session import build_session
from tests import odd_data
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run many small query plans, so compilation dominates the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cluster_spark(spark) -> SparkSession:
    """Return a session that forces large-table plans: no auto-broadcast or coalescing, and a low group size limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_data.tables(seed=7))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
