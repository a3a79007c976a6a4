"""Streaming sources and sinks: read Parquet files from an inbox and update tables atomically per micro-batch."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.schema import TABLES
from airside.sources import files
from airside.sources.manifests import ConcurrentChangeError
from airside.sources.warehouse import Warehouse, publishing

BatchHandler = Callable[[Warehouse, DataFrame], None]

# Backoff in seconds before each retry of a batch that conflicted with a concurrent commit.
RETRY_PAUSES = (1, 2, 4, 8, 16, 32)

_log = logging.getLogger(__name__)


def ingestion_order() -> Column:
    """Return a sort key for a ``Wiring.feed`` without sequence numbers: file mtime, path, then row index."""
    return F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"
    )


@dataclass(frozen=True)
class Wiring:
    """Source and sink configuration for a stream.

    Attributes:
        inbox_dir: Landing directory with one subdirectory per feed. Parquet files are moved in as they arrive.
        data_dir: Directory of the initial tables, if any.
        output_dir: Directory for the updated tables and the stream's checkpoint.
        files_per_batch: Maximum files per micro-batch, used to process a backlog incrementally.
        bytes_per_batch: Maximum bytes per micro-batch; use instead of ``files_per_batch``. At least one file is read.
    """

    spark: SparkSession
    inbox_dir: str
    data_dir: str | None
    output_dir: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def feed(self, name: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        feed_dir = f"{self.inbox_dir}/{name}"
        files.make_folder(self.spark, feed_dir)
        reader = self.spark.readStream.schema(TABLES[name].struct).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(feed_dir)

    def tables(self) -> Warehouse:
        """Return the warehouse at its latest committed version."""
        return Warehouse(self.spark, self.output_dir, self.data_dir)

    def sink(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> DataStreamWriter:
        """Run ``handler`` on each micro-batch and commit all of its changes as one version.

        Spark may replay the last batch after a restart, so the handler must be idempotent.
        It is also retried against the latest tables if another job commits while it runs. Once
        retries are exhausted the stream fails, and can be resumed without data loss.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for delay in (0, *RETRY_PAUSES):
                time.sleep(delay)
                if self._try_step(handler, batch_df):
                    return
                _log.info("%s: the tables changed during batch %d", name, batch_id)
            raise ConcurrentChangeError(
                f"other jobs kept changing {self.output_dir} during batch {batch_id} of {name}"
            )

        return self._writer(name, df).outputMode(mode).foreachBatch(process_batch)

    def file_sink(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Append the stream to ``<output_dir>/<name>`` as Parquet. Spark commits each batch exactly once."""
        return (
            self._writer(name, df)
            .format("parquet")
            .option("path", f"{self.output_dir}/{name}")
        )

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.output_dir}/_streams/{name}"
        )

    def _try_step(self, handler: BatchHandler, batch_df: DataFrame) -> bool:
        try:
            with publishing(self.spark, self.data_dir, self.output_dir) as warehouse:
                handler(warehouse, batch_df)
        except ConcurrentChangeError:
            return False
        return True
