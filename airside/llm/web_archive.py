"""Store web pages in WARC files, with deduplicated payloads and an index for lookup by URL.

::

    <root>/warc/<id>.warc.gz     WARC records, one gzip member each
    <root>/index/<id>.cdxj.gz    index shards (see ``capture_index``)
    <root>/index_shard/...       the shard manifest, published once the whole run has succeeded

Tasks write the files directly. Only files referenced by the published index are part of the archive,
so failed or duplicate task attempts and aborted runs add nothing to it.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by, nulls_last
from airside.functions.times import as_utc
from airside.llm.batches import map_rows
from airside.llm.capture_index import (
    BLOCK_BYTES,
    SHARD_SCHEMA,
    search_index,
    write_index,
)
from airside.llm.page_records import (
    PAGE_SCHEMA,
    WRITTEN_RECORD_SCHEMA,
    PageWriter,
    fetch_pages,
)
from airside.llm.url_keys import sanitize_url, url_key
from airside.llm.warc_format import MemberLocation
from airside.operators.crowds import salted_left_join
from airside.operators.hot_keys import shuffle_partitions
from airside.sources import files, scratch
from airside.sources.tables import create_literal_df
from airside.sources.warehouse import Warehouse, publishing

TARGET_FILE_BYTES = 2**30

_ID_RANGE_BITS = 20


@dataclass(frozen=True)
class WebArchive:
    """A web archive in the directory ``root``, which must be accessible from all executors.

    Attributes:
        file_bytes: The size at which a task rolls over to a new WARC file.
        block_bytes: The uncompressed size of an index block.
    """

    spark: SparkSession
    root: str
    file_bytes: int = TARGET_FILE_BYTES
    block_bytes: int = BLOCK_BYTES

    def add(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Write and index one record per row of ``page_id``, ``url`` and ``html``. Other columns are ignored.

        The payload is the full HTML in UTF-8, or empty if it is null. Payloads of at least ``min_revisit_bytes``
        are deduplicated within this run: the row with the smallest id becomes a ``response`` record, and the
        others become ``revisit`` records without a payload. Null ids sort last, ties are broken by URL, and
        only one of a set of duplicate rows becomes the response. Shorter payloads are always written as
        responses. An empty input adds nothing.

        The pages are scanned twice. They are shuffled (without skew) only if the revisits are too large to broadcast.
        """
        captured_at = as_utc(captured_at or datetime.now(UTC))
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        records = pages.select(
            F.col("page_id").cast("long"),
            sanitize_url(F.col("url")).alias("url"),
            payload,
        )
        writer = PageWriter(self._folder("warc"), self.file_bytes, captured_at)

        with publishing(self.spark, None, self.root) as warehouse:
            revisits, responses = _split_revisits(records, min_revisit_bytes)
            written = scratch.materialize(
                map_rows(responses, writer.responses, WRITTEN_RECORD_SCHEMA)
            )
            originals = written.select("content", F.struct("*").alias("original"))
            resolved = salted_left_join(
                revisits, originals, "content", spread_by="serial"
            )
            resolved = resolved.sortWithinPartitions("content").select(
                "page_id", "url", "payload_bytes", "original"
            )
            captures = written.union(
                map_rows(resolved, writer.revisits, WRITTEN_RECORD_SCHEMA)
            ).drop("record_id", "content")
            keyed_captures = scratch.materialize(
                captures.withColumn("url_key", url_key(F.col("url")))
            )
            index_entries = keyed_captures.withColumn(
                "timestamp", F.lit(f"{captured_at:%Y%m%d%H%M%S}")
            )
            shards = write_index(index_entries, self._folder("index"), self.block_bytes)
            warehouse.append(
                "index_shard", shards.withColumn("run", F.lit(warehouse.version + 1))
            )

    def shards(self) -> DataFrame:
        """Return the published index shards."""
        manifest = Warehouse(self.spark, self.root).find("index_shard")
        return (
            create_literal_df(self.spark, f"{SHARD_SCHEMA}, run int", [])
            if manifest is None
            else manifest
        )

    def find(self, urls: DataFrame, scope: str = "exact") -> DataFrame:
        """Return the index entries matching the ``url`` column, each once, without opening any WARC file.

        URLs are compared by ``url_key``. A null URL matches pages that have no URL.

        Args:
            scope: ``exact`` for the URL itself, ``prefix`` for all URLs starting with it, ``host`` for its
                entire host, or ``domain`` for its host and all subdomains.
        """
        return search_index(urls, scope, self.shards(), self._folder("index"))

    def read(self, captures: DataFrame) -> DataFrame:
        """The records for rows of ``find``, by range reads. The job fails if one does not match its digests.

        Returns:
            ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` (the id of a revisit's
            response), and the full ``payload`` with its ``payload_digest``, also for a revisit.
        """
        # Entries are small but expensive to fetch, so repartition explicitly to stop AQE from coalescing them.
        offset_bucket = F.shiftright("offset", _ID_RANGE_BITS)
        partitioned = captures.repartition(
            shuffle_partitions(self.spark), "filename", offset_bucket
        )
        locations = partitioned.select(
            *MemberLocation._fields, "original"
        ).sortWithinPartitions("filename", "offset")
        return map_rows(
            locations, partial(fetch_pages, self._folder("warc")), PAGE_SCHEMA
        )

    def _folder(self, name: str) -> str:
        return f"{files.qualify_path(self.spark, self.root)}/{name}"


def _split_revisits(records: DataFrame, min_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split records into revisits, which carry a ``content`` hash instead of the payload, and responses, which keep it."""
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    metadata = records.select(
        "page_id", "url", content_hash, F.length("payload").alias("payload_bytes")
    )
    # The row ids distinguish duplicate rows. Materializing them keeps them stable across task retries.
    with_row_ids = metadata.filter(F.col("payload_bytes") >= min_bytes).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    candidates = scratch.materialize(with_row_ids)
    first_record = first_by(
        F.struct("serial", "page_id", "url"), nulls_last("page_id"), "url", "serial"
    ).alias("first")
    originals = (
        candidates.groupBy("content").agg(first_record).select("content", "first.*")
    )
    revisits = scratch.materialize(candidates.join(originals, "serial", "left_anti"))

    record_key = F.struct("page_id", "url", "content")
    revisit_keys = revisits.select(record_key.alias("other")).distinct()
    duplicate_keys = scratch.materialize(
        revisit_keys.join(originals, record_key == F.col("other"), "left_semi")
    )
    hashed = records.select("*", content_hash)
    keys_match = record_key == F.col("other")
    responses = (
        records
        if revisits.isEmpty()
        else hashed.join(revisit_keys, keys_match, "left_anti").drop("content")
    )
    if not duplicate_keys.isEmpty():
        responses = responses.union(
            hashed.join(duplicate_keys, keys_match, "left_semi")
            .drop("content")
            .distinct()
        )
    return revisits, responses
