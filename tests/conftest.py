"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tillfold.session import build_session
from tillfold.sinks.scratch import CHECKPOINT_SETTING


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Compilation and memory allocation dominate runtime on tiny inputs; the next four settings reduce that overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # This time zone has a DST transition on 2025-03-09, within the test data's range. It must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillfold-tests", spark_conf)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
