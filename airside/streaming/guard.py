"""Streaming validation of runway status updates.

Unlike the other rules, this one modifies no table, so it is a plain streaming query: the state store
deduplicates by request id, and the file sink commits each micro-batch exactly once. A batch never reads
earlier output. The state grows by one id per request, because a duplicate may arrive at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.functions.columns import first_matching_label
from airside.plans.operations.runway_guard import (
    GUARD_JOURNAL,
    PROPOSED_COLUMNS,
    validate_proposed_updates,
)
from airside.sources.tables import create_literal_table
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds
from airside.streaming.wiring import Wiring
from airside.vocabulary import RUNWAY_UPDATE

DECISIONS_FOLDER = "guarded_runway_updates"


def validate_runway_updates(ops_request: DataFrame, runway: DataFrame) -> DataFrame:
    """Deduplicate and validate runway updates, adding ``outcome`` and ``verdict`` (``accepted`` or ``rejected``)."""
    updates_df = ops_request.filter(F.col("kind") == RUNWAY_UPDATE).select(
        "request_id", "requested_at", *PROPOSED_COLUMNS
    )
    verdict = first_matching_label(
        {"accepted": F.col("outcome") == GUARD_JOURNAL.accepted}, otherwise="rejected"
    )
    return validate_proposed_updates(
        updates_df.dropDuplicates(["request_id"]), runway
    ).withColumn("verdict", verdict)


def runway_guard_stream(wiring: Wiring) -> DataStreamWriter:
    """Write decisions partitioned by ``verdict``, using a snapshot of ``runway`` taken when the stream is built."""
    decisions_df = validate_runway_updates(
        wiring.feed("ops_request"), wiring.tables().read("runway")
    )
    return wiring.file_sink(DECISIONS_FOLDER, decisions_df).partitionBy("verdict")


def read_guard_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the decisions of all committed batches. Filtering on ``verdict`` prunes partitions."""
    schema = validate_runway_updates(
        create_literal_table(spark, "ops_request"),
        create_literal_table(spark, "runway"),
    ).schema
    return spark.read.schema(schema).parquet(f"{output_dir}/{DECISIONS_FOLDER}")


def run_stream_runway_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the runway updates through validation and return the decisions."""
    warehouse = replay_feeds(
        spark, runway_guard_stream, ["ops_request"], data_dir, output_dir, num_batches
    )
    decisions_df = read_guard_decisions(spark, warehouse.root)
    return decisions_df.select(
        "request_id", "requested_at", "strip_id", "proposed_status", "outcome"
    )
