"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airside.jobs import load_reference_sql
from airside.schema import CORE_TABLES, FEED_TABLES, TABLES
from airside.sources.tables import get_export_path, create_literal_table
from airside.sources.warehouse import read_table

INPUT_TABLES = (*CORE_TABLES, *FEED_TABLES, "hangar")
NOON = datetime(2026, 6, 15, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the named table's schema. Columns omitted from a row are null."""
    columns = TABLES[name].columns
    assert all(set(row) <= set(columns) for row in rows)
    return create_literal_table(
        spark, name, [[row.get(column) for column in columns] for row in rows]
    )


def write_test_tables(
    folder: Path, tables: Mapping[str, list[dict]], others: Iterable[str] = INPUT_TABLES
) -> str:
    """Write ``tables`` as Parquet exports, plus an empty export for each remaining table in ``others``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*others, *tables}:
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(TABLES[name].struct)
        )
        pq.write_table(arrow_table, get_export_path(str(folder), name))
    return str(folder)


def read_input_tables(folder: str | Path) -> dict[str, list[dict]]:
    """Read all input tables as lists of rows."""
    return {
        name: pq.read_table(get_export_path(str(folder), name)).to_pylist()
        for name in INPUT_TABLES
    }


def run_duckdb_query(folder: str | Path, query: str) -> list[dict]:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(get_export_path(str(folder), name)).create_view(
                name
            )
        return pa.table(connection.sql(query)).to_pylist()


def run_reference_sql(folder: str | Path, job: str) -> list[dict]:
    """Run a job's reference SQL over the input tables and return the expected rows."""
    return run_duckdb_query(folder, load_reference_sql(job))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving row order and optionally selecting only ``columns``."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def stored(spark: SparkSession, folder: str, name: str) -> list[dict]:
    """Return the rows of the latest published version of a table."""
    return collect_dicts(read_table(spark, folder, name))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, *map(_sort_key, value.values()))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    return (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[name], right[name]) for name in left
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, including duplicate counts, column names and column order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
