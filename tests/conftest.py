"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hectoscope.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, write_source

INJECTED_FAILURES = 12
SECONDS_BETWEEN_FAILURES = 0.4


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    # On tables this small, the optimising JIT compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={folder}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test with both the small-table and the large-table query plans."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate node loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(INJECTED_FAILURES):
            if not stop_event.wait(SECONDS_BETWEEN_FAILURES):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic dataset with about 10,000 sales."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to a realistic dataset with about 100,000 sales, enough to test models and estimates."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
