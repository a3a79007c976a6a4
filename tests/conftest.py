"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airside.operators.hot_keys import HOT_KEY_ROWS_SETTING
from airside.session import build_local_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import read_input_tables, write_test_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The suite runs thousands of tiny jobs, which are fastest with the JIT limited to the C1 compiler.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_local_session(cores=os.cpu_count(), memory="6g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a very low hot-key threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_test_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward(awkward_dir: str) -> dict[str, list[dict]]:
    return read_input_tables(awkward_dir)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
