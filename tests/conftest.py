from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbflow.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.landing import StreamingJobHarness

# Test runtime is dominated by compilation and task startup rather than computation.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a fractional-hour UTC offset, to catch results that depend on the time zone."""
    session = build_session(
        8, TEST_SPARK_CONFIG | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def live(spark: SparkSession, tmp_path: Path) -> Iterator[StreamingJobHarness]:
    harness = StreamingJobHarness(spark, tmp_path)
    yield harness
    harness.stop()
