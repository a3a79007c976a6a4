"""Shared fixtures for the corpus operator tests."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from airside.sources.scratch import materialize
from tests.llm.samples import documents, make_edge_case_rows, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(
        with_colliding_columns(documents(spark, make_edge_case_rows())).repartition(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []))


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")
