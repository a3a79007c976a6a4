"""Corpus table readers, and fold assignment for holding evaluation rows out of training."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.sources.tables import get_export_path

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return _read(spark, data_dir, "documents", DOCUMENT_COLUMNS)


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` (0 or 1) from the ``labels`` table. Not every document has a label."""
    return _read(spark, data_dir, "labels", {"doc_id": "long", "toxic": "int"})


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` from the ``embeddings`` table."""
    return _read(
        spark, data_dir, "embeddings", {"vec_id": "long", "embedding": "array<double>"}
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table of raw web pages."""
    return _read(
        spark, data_dir, "pages", {"page_id": "long", "url": "string", "html": "string"}
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return null_as_false(F.crc32(F.col("doc_id").cast("string")) % folds == fold)


def resolve_tokenizer_path(filename: str) -> Path:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``. Executors do not need access to it."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


def _read(
    spark: SparkSession, data_dir: str, table: str, column_types: dict[str, str]
) -> DataFrame:
    df = spark.read.parquet(get_export_path(data_dir, table))
    return df.select(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )
