"""Small sample corpora and test helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.jobs import load_reference_sql
from airside.sources.tables import get_export_path, create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary or output columns.
COLLIDING_COLUMNS = (
    "row",
    "rank",
    "serial",
    "key",
    "unit",
    "count",
    "Score",
    "size",
    "fingerprint",
    "epoch",
    "a.b",
)

_SYLLABLES = {
    "north": ["ka", "tor", "vik", "sen", "hal", "rø"],
    "south": ["mi", "lo", "gua", "pez", "ñu", "bo"],
}


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate random text in one of two synthetic languages, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def make_edge_case_rows(long_text_size: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    duplicate_row = (7, generate_text(1, 40), "north", "web", 1)
    return [
        (1, None, "north", "web", None),
        (2, "", "south", "books", 0),
        (3, " \t\r\n\x0b\x0c ", None, "blank", 7),
        (4, "One", "north", None, 3),
        (5, "É é x 😀😀 İ \x00 \x1c 日本語   end\n", "south", "Ωmega", 5),
        (6, generate_text(0, long_text_size), "north", "web", -1),
        duplicate_row,
        duplicate_row,
        (8, generate_text(1, 40), "north", "books", 1),
        (9, generate_text(2, 30, "south"), "south", "books", 1),
        (9, generate_text(3, 25, "south"), "south", "web", 1),
        (None, generate_text(4, 50, "south"), "south", None, 1),
        (None, None, None, None, None),
        (-(2**63), "12345 !!! 678", "north", "web", 13),
        (2**63 - 1, "x" * long_text_size, None, "web", long_text_size),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema."""
    return create_literal_df(spark, SCHEMA, rows)


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create one document per text, with sequential ids starting at 0."""
    return documents(
        spark, [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add the ``COLLIDING_COLUMNS``, each set to the sentinel value ``"mine"``."""
    return docs.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(
    rows: list[dict], *overwritten_columns: str
) -> None:
    """Assert that all colliding columns are unchanged, except those overwritten by an output column."""
    preserved_columns = [
        name for name in COLLIDING_COLUMNS if name.lower() not in overwritten_columns
    ]
    assert rows
    assert all(row[name] == "mine" for row in rows for name in preserved_columns)


def run_reference_sql(data_dir: str | Path, table: str, job: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB against one table in ``data_dir`` and return the expected rows."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(get_export_path(str(data_dir), table)))
        return pa.table(connection.sql(load_reference_sql(job))).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs and runs entirely in the JVM."""
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
