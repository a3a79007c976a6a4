"""Replay recorded feeds through a stream, to backfill its tables or to test a change."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.schema import FEED_TABLES, TABLES
from airside.sources import files, scratch
from airside.sources.warehouse import Warehouse, read_table
from airside.streaming.wiring import Wiring

# By default a feed is split into DEFAULT_BATCHES batches, or more if a batch would exceed ROWS_PER_BATCH rows.
DEFAULT_BATCHES = 3
ROWS_PER_BATCH = 1_000_000_000


def replay_feeds(
    spark: SparkSession,
    build_stream: Callable[[Wiring], DataStreamWriter],
    feeds: Sequence[str],
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> Warehouse:
    """Replay the feeds in ``data_dir`` through a stream in arrival order, and return the resulting warehouse.

    The stream stops after each delivery and resumes from its checkpoint for the next. Rerunning with the
    same output directory completes any unfinished deliveries, and then delivers new or changed rows.
    """
    feed_dfs = {feed: read_table(spark, data_dir, feed) for feed in feeds}
    return replay_rows(spark, build_stream, feed_dfs, data_dir, output_dir, num_batches)


def replay_rows(
    spark: SparkSession,
    build_stream: Callable[[Wiring], DataStreamWriter],
    feed_dfs: Mapping[str, DataFrame],
    data_dir: str | None = None,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> Warehouse:
    """Like ``replay_feeds``, but with a DataFrame per feed. A ``delivery`` column, if present, defines the batches."""
    output_dir = output_dir or scratch.create_scratch_folder(spark)
    pending_dir, inbox_dir = (
        f"{output_dir}/_replays/{build_stream.__name__}/{subdir}"
        for subdir in ("pending", "inbox")
    )
    for feed, df in feed_dfs.items():
        _enqueue_new_rows(df, feed, num_batches, pending_dir, inbox_dir)

    context = Wiring(spark, inbox_dir, data_dir, output_dir)
    writer = build_stream(context).trigger(availableNow=True)
    # Run at least once even if nothing is pending, since the last delivery may not have been fully processed.
    for deliveries in list(
        zip_longest(
            *(_list_pending_deliveries(spark, pending_dir, feed) for feed in feed_dfs)
        )
    ) or [()]:
        for delivery in filter(None, deliveries):
            files.move(spark, f"{pending_dir}/{delivery}", f"{inbox_dir}/{delivery}")
        writer.start().awaitTermination()
    return context.tables()


def _list_pending_deliveries(
    spark: SparkSession, pending_dir: str, feed: str
) -> list[str]:
    return [
        f"{feed}/{intake}/{delivery}"
        for intake in _numbered(spark, f"{pending_dir}/{feed}", "intake")
        for delivery in _numbered(spark, f"{pending_dir}/{feed}/{intake}", "delivery")
    ]


def _numbered(spark: SparkSession, parent_dir: str, partition_col: str) -> list[str]:
    """List the ``<partition_col>=<number>`` partitions in a directory, in numeric order."""
    partitions = [
        name
        for name in files.children(spark, parent_dir)
        if name.startswith(f"{partition_col}=")
    ]
    return sorted(
        partitions, key=lambda name: int(name.removeprefix(f"{partition_col}="))
    )


def _enqueue_new_rows(
    df: DataFrame, feed: str, num_batches: int, pending_dir: str, inbox_dir: str
) -> None:
    """Atomically add the rows that are not already delivered or pending to the feed's pending deliveries."""
    spark = df.sparkSession
    if intakes := _numbered(spark, f"{pending_dir}/{feed}", "intake"):
        files.make_folder(spark, f"{inbox_dir}/{feed}")
        reader = spark.read.schema(TABLES[feed].struct).option(
            "recursiveFileLookup", "true"
        )
        df = scratch.materialize(
            _filter_new_or_changed_rows(
                df, feed, reader.parquet(f"{pending_dir}/{feed}", f"{inbox_dir}/{feed}")
            )
        )
        if df.isEmpty():
            return
    staging_dir = f"{pending_dir}/{feed}-{files.generate_unique_name()}"
    if "delivery" in df.columns:
        df.write.partitionBy("delivery").parquet(staging_dir)
    else:
        _split_into_deliveries(
            df,
            TABLES[feed].key[0],
            max(num_batches, math.ceil(df.count() / ROWS_PER_BATCH)),
            staging_dir,
        )
    files.move(spark, staging_dir, f"{pending_dir}/{feed}/intake={len(intakes)}")


def _filter_new_or_changed_rows(
    df: DataFrame, feed: str, queued_df: DataFrame
) -> DataFrame:
    """Keep rows that differ from the latest queued row for their key. ``FEED_TABLES`` rows are immutable, so only keys are compared."""
    table = TABLES[feed]
    if feed in FEED_TABLES:
        return df.join(
            queued_df.select(*table.key).distinct(), list(table.key), "left_anti"
        )
    row_struct = F.struct(*table.columns)
    intake_number = F.regexp_extract(
        "_metadata.file_path", r"/intake=(\d+)/delivery=[^/]+/[^/]+$", 1
    ).cast("int")
    latest_df = (
        queued_df.groupBy(*table.key)
        .agg(F.max_by(row_struct, intake_number).alias("_queued"))
        .select("_queued")
    )
    return df.join(latest_df, row_struct == F.col("_queued"), "left_anti")


def _split_into_deliveries(
    df: DataFrame, order_col: str, num_batches: int, output_dir: str
) -> None:
    """Range-partition the rows on ``order_col`` into deliveries of roughly equal size, in a single write."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(order_col, quantiles, 30 * num_batches)
    ).first()[0]
    if upper_bounds is None:
        df.write.parquet(f"{output_dir}/delivery=0")
    else:
        delivery_number = F.size(
            F.filter(F.lit(upper_bounds), lambda bound: bound < F.col(order_col))
        )
        df.withColumn("delivery", delivery_number).write.partitionBy(
            "delivery"
        ).parquet(output_dir)
