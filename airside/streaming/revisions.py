"""Incremental counts over a stream of flight records that can be revised.

A flight is recorded when it is planned, and again when it takes off and when it lands. Each stream here
stores every flight's current contribution to the counts. A micro-batch looks up the previous contributions
of its flights and retracts them as it adds the new ones, so reprocessing a batch is idempotent.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.functions.columns import null_as_false, known
from airside.functions.times import timestamp_literal, utc_date, utc_hour
from airside.operators.keyed import (
    DELETED,
    last_per_key,
    filter_by_batch_keys,
    build_key_filter,
    union_all,
)
from airside.operators.rollups import Rollup
from airside.plans.flights import (
    departures,
    flight_status,
    is_landing,
    is_takeoff,
    get_actual_movements,
)
from airside.schema import TABLES
from airside.sources.scratch import materialize
from airside.sources.tables import create_literal_table
from airside.sources.warehouse import Warehouse, publishing
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds, replay_rows
from airside.streaming.wiring import Wiring, ingestion_order

STATUS_COUNTS_TABLE = "flight_status_count"
STATUS_COUNTS_ROLLUP = Rollup(
    "flight_date",
    ("airport_id", "flight_status"),
    counts=("flights",),
    latest="last_movement",
)
HOURLY_MOVEMENTS_TABLE = "hourly_movements"
HOURLY_ROLLUP = Rollup(
    "hour_start", ("strip_id",), counts=("takeoffs", "landings"), latest="last_event"
)

_COUNTED_MOVEMENTS_TABLE = "counted_movement"


def status_entries(flight: DataFrame) -> DataFrame:
    """Return the ``STATUS_COUNTS_ROLLUP`` entry for each flight that has an airport and a planned departure time."""
    return departures(flight.filter(known("planed_take_off_time"))).select(
        "airport_id",
        utc_date("planed_take_off_time").alias("flight_date"),
        flight_status().alias("flight_status"),
        F.lit(1).alias("flights"),
        F.greatest("actual_take_off_time", "actual_landing_time").alias(
            "last_movement"
        ),
    )


def apply_flight_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert each flight's highest revision if it is newer than the stored one, and update the status counts.

    A flight stored without a revision number is overwritten by any revision.
    """
    latest_df = last_per_key(
        revisions.filter(known("code_flight", "revision")),
        ["code_flight"],
        ["revision", "*"],
    )
    versions_df, flight_df = map(
        build_key_filter(revisions, "code_flight"),
        warehouse.read_all("flight_version", "flight").values(),
    )
    joined_df = latest_df.join(
        versions_df.withColumnRenamed("revision", "stored_revision"),
        "code_flight",
        "left",
    )
    updates_df = materialize(
        joined_df.filter(~null_as_false(F.col("revision") <= F.col("stored_revision")))
    )
    previous_df = flight_df.join(updates_df, "code_flight", "left_semi")
    warehouse.upsert("flight", updates_df)
    warehouse.upsert("flight_version", updates_df)

    def read_entries_between(first_date: date, last_date: date) -> DataFrame:
        start, end = (
            timestamp_literal(datetime.combine(day, time_of_day))
            for day, time_of_day in ((first_date, time.min), (last_date, time.max))
        )
        return status_entries(
            warehouse.read("flight").filter(
                F.col("planed_take_off_time").between(start, end)
            )
        )

    counts_df = warehouse.read(STATUS_COUNTS_TABLE)
    corrections_df = STATUS_COUNTS_ROLLUP.corrections(
        counts_df,
        status_entries(updates_df),
        status_entries(previous_df),
        read_entries_between,
    )
    warehouse.upsert(STATUS_COUNTS_TABLE, corrections_df)


def flight_revision_stream(wiring: Wiring) -> DataStreamWriter:
    """Maintain ``flight`` and ``flight_status_count`` from the ``flight_revision`` feed, which may be out of order.

    The counts are initialized once from the stored flights, or start empty if there is no ``flight`` table.
    """
    if wiring.tables().find(STATUS_COUNTS_TABLE) is None:
        with publishing(wiring.spark, wiring.data_dir, wiring.output_dir) as warehouse:
            if (flight_df := warehouse.find("flight")) is None:
                warehouse.replace(
                    "flight", flight_df := create_literal_table(wiring.spark, "flight")
                )
            warehouse.replace(
                STATUS_COUNTS_TABLE,
                STATUS_COUNTS_ROLLUP.totals(status_entries(flight_df)),
            )
    return wiring.sink(
        "flight_revisions", wiring.feed("flight_revision"), apply_flight_revisions
    )


def replay_flight_revisions(
    revisions: DataFrame,
    data_dir: str | None = None,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay recorded revisions, batched by their ``delivery`` column if present, and return the status counts."""
    feed_dfs = {"flight_revision": revisions}
    warehouse = replay_rows(
        revisions.sparkSession,
        flight_revision_stream,
        feed_dfs,
        data_dir,
        output_dir,
        batches,
    )
    return warehouse.read(STATUS_COUNTS_TABLE)


def to_hourly_rollup_entries(movements_df: DataFrame) -> DataFrame:
    """Convert rows from ``get_actual_movements`` to ``HOURLY_ROLLUP`` entries."""
    return movements_df.select(
        "strip_id",
        utc_hour("time").alias("hour_start"),
        is_takeoff().cast("long").alias("takeoffs"),
        is_landing().cast("long").alias("landings"),
        F.col("time").alias("last_event"),
    )


def count_movements(warehouse: Warehouse, records: DataFrame) -> None:
    """Update ``hourly_movements`` to count only each flight's latest record, ordered by ``received``."""
    runway_df = warehouse.read("runway").select("strip_id", "airport_id")
    key_cols = list(TABLES[_COUNTED_MOVEMENTS_TABLE].key)
    latest_df = last_per_key(
        records.filter(known("code_flight")), ["code_flight"], ["received"]
    )
    movements_df = materialize(
        get_actual_movements(latest_df, "code_flight").join(
            runway_df, "strip_id", "left_semi"
        )
    )
    previous_df = materialize(
        filter_by_batch_keys(
            warehouse.read(_COUNTED_MOVEMENTS_TABLE), records, "code_flight"
        )
    )
    tombstones_df = previous_df.join(movements_df, key_cols, "left_anti").withColumn(
        DELETED, F.lit(True)
    )
    warehouse.upsert(_COUNTED_MOVEMENTS_TABLE, union_all([movements_df, tombstones_df]))

    def read_entries_between(first_hour: datetime, last_hour: datetime) -> DataFrame:
        in_range = F.col("time").between(
            timestamp_literal(first_hour),
            timestamp_literal(last_hour + timedelta(hours=1)),
        )
        return to_hourly_rollup_entries(
            warehouse.read(_COUNTED_MOVEMENTS_TABLE).filter(in_range)
        )

    counts_df = warehouse.read(HOURLY_MOVEMENTS_TABLE)
    corrections_df = HOURLY_ROLLUP.corrections(
        counts_df,
        to_hourly_rollup_entries(movements_df),
        to_hourly_rollup_entries(previous_df),
        read_entries_between,
    )
    warehouse.upsert(
        HOURLY_MOVEMENTS_TABLE, corrections_df.join(runway_df, "strip_id", "left")
    )


def hourly_movement_stream(wiring: Wiring) -> DataStreamWriter:
    """Maintain ``hourly_movements`` per known runway and UTC hour. A flight's latest record supersedes earlier ones."""
    return wiring.sink(
        HOURLY_MOVEMENTS_TABLE,
        wiring.feed("flight").withColumn("received", ingestion_order()),
        count_movements,
    )


def run_stream_hourly_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the flight records and return the take-off and landing counts per runway and hour."""
    return replay_feeds(
        spark, hourly_movement_stream, ["flight"], data_dir, output_dir, batches
    ).read(HOURLY_MOVEMENTS_TABLE)
