"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They survive the loss of any executor. The only folders ever removed are the uniquely named ones
that this module made in the same application.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airside.sources import files

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_FOLDER_PREFIX = f"airside-{files.generate_unique_name()[:12]}-"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_scratch_root(spark)}/{_FOLDER_PREFIX}{files.generate_unique_name()}"
    )
    fs, hadoop_path = files.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def is_temporary(path: str) -> bool:
    """Return whether ``path`` is in a scratch directory that is deleted when this application exits."""
    return f"/{_FOLDER_PREFIX}" in path


@contextmanager
def scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory for data materialized in the block. It is deleted on exit so streams do not leak files."""
    scratch_dir = create_scratch_folder(spark)
    token = _current_scope.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.resolve(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike ``checkpoint()``, writing Parquet lets downstream steps prune columns, count rows from metadata
    and choose join strategies based on the actual data size.
    """
    return _write_and_read_back(df, _new_scratch_path(df.sparkSession), *partition_by)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint, which can no longer be read."""
        path = _new_scratch_path(df.sparkSession)
        checkpointed_df = _write_and_read_back(df, path)
        if self._latest:
            fs, hadoop_path = files.resolve(df.sparkSession, self._latest)
            fs.delete(hadoop_path, True)
        self._latest = path
        return checkpointed_df


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_current_scope.get() or create_scratch_folder(spark)}/{files.generate_unique_name()}"


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
