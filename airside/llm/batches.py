"""Helpers for running NumPy and Arrow code over texts in size-bounded batches."""

import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airside.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 2 * 2**20

_ROWS_PER_STEP = 512


def configure_worker_import_path(spark: SparkSession) -> None:
    """Set a default ``PYTHONPATH`` so local Python workers can import the library. Remote ones need ``--py-files``."""
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).resolve().parents[2])
    )


def release_memory() -> None:
    """Release freed buffers from Arrow's pool, which would raise the peak memory of later tasks in a reused worker."""
    pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split the array into consecutive slices of whole texts, each at most ``slice_bytes`` plus one text."""
    return (
        texts[text_slice]
        for text_slice in slice_by_size(byte_lengths(texts), slice_bytes)
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return consecutive slices whose item sizes total at most ``max_size`` plus one item."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // max_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices, len(sizes)])
        if stop > start
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 byte strings."""
    return texts.cast(pa.binary()).to_pylist()


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts and add the ``schema`` columns, which it returns keyed by name.

    Only the text column is sent to Python workers. The texts passed to ``func`` are non-null and valid UTF-8.
    """
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for columns in map(func, slice_texts(texts, slice_bytes)):
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    configure_worker_import_path(docs_df.sparkSession)
    return with_struct_fields(
        docs_df,
        F.arrow_udf(process_batches, schema)(F.make_valid_utf8(text_or_empty())),
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Map each partition's rows through ``func``, which yields rows of ``schema``. Meant for work such as file I/O.

    Output is returned to Spark in batches of about ``SLICE_BYTES``, regardless of row size or count.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_STEP)
        )
        buffer, buffer_bytes = [], 0
        for row in func(
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        ):
            buffer.append(tuple(row))
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row))
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    configure_worker_import_path(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
