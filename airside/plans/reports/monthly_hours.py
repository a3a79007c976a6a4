"""Incrementally maintained table of flight hours per plane and month."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known, null_as_zero
from airside.functions.times import (
    HOUR,
    as_utc,
    timestamp_literal,
    total_micros,
    utc_month,
)
from airside.plans.flights import flight_duration_micros, is_completed
from airside.sources.warehouse import Warehouse, publishing

MONTHLY_TABLE = "monthly_utilization"
PROCESSED_FLIGHTS_TABLE = "monthly_utilization_flights"
INITIAL_LOAD_END = datetime(2026, 12, 15, tzinfo=UTC)


def merge_landed_flights(warehouse: Warehouse, flight: DataFrame) -> None:
    """Merge completed flights into the monthly table, upserting only the affected months.

    Processed flight codes are tracked in a separate table, so the merge is idempotent and
    increments may overlap or be replayed.
    """
    new_flights = flight.filter(known("plane_id") & is_completed()).select(
        "code_flight",
        "plane_id",
        "actual_take_off_time",
        flight_duration_micros().alias("micros"),
    )
    if (processed_flights := warehouse.find(PROCESSED_FLIGHTS_TABLE)) is not None:
        new_flights = new_flights.join(processed_flights, "code_flight", "left_anti")
    warehouse.append(PROCESSED_FLIGHTS_TABLE, new_flights)

    monthly_deltas = (
        warehouse.last_appended(PROCESSED_FLIGHTS_TABLE)
        .groupBy("plane_id", utc_month("actual_take_off_time").alias("flight_month"))
        .agg(
            F.count("*").alias("new_flights"),
            total_micros("micros").alias("new_micros"),
            F.max("actual_take_off_time").alias("new_take_off"),
        )
    )
    merged = monthly_deltas.join(
        warehouse.read(MONTHLY_TABLE), ["plane_id", "flight_month"], "left"
    ).withColumns(
        {
            "flights_num": null_as_zero("flights_num") + F.col("new_flights"),
            "flight_micros": null_as_zero("flight_micros") + F.col("new_micros"),
            "last_take_off": F.greatest("last_take_off", "new_take_off"),
        }
    )
    warehouse.upsert(MONTHLY_TABLE, merged)


def read_monthly_hours(warehouse: Warehouse) -> DataFrame:
    """Read the monthly table, converting its exact microsecond totals to hours."""
    flight_hours = F.col("flight_micros").cast("double") / HOUR
    return warehouse.read(MONTHLY_TABLE).select(
        "plane_id",
        "flight_month",
        "flights_num",
        flight_hours.alias("flight_hours"),
        "last_take_off",
    )


def run_refresh_aircraft_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: Sequence[datetime] = (INITIAL_LOAD_END, INITIAL_LOAD_END),
) -> DataFrame:
    """Incrementally refresh the monthly flight hours table.

    The initial load covers flights that landed before the earliest timestamp in ``increments``. Each
    increment then merges all flights that landed at or after its timestamp, without double counting.
    """
    landing_time = F.col("actual_landing_time")
    with publishing(spark, data_dir, output_dir) as warehouse:
        flight = warehouse.read("flight")
        merge_landed_flights(
            warehouse,
            flight.filter(
                landing_time < timestamp_literal(min(increments, key=as_utc))
            ),
        )
        for since in increments:
            merge_landed_flights(
                warehouse, flight.filter(landing_time >= timestamp_literal(since))
            )
    return read_monthly_hours(warehouse)
