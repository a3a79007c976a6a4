"""Passenger counts per flight and missed-connection detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.functions.times import DAY, MINUTE, micros_between, minutes_between
from airside.operators import running
from airside.operators.timeline import scan
from airside.plans.flights import arrival_delay_micros, is_planned
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables

MAX_LAYOVER = DAY
MIN_CONNECTION_MINUTES = 30


def count_flight_passengers(flight: DataFrame, booking: DataFrame) -> DataFrame:
    """Count distinct tickets and passports per flight, and the passenger minutes lost to arrival delay.

    A ticket is shared if it appears with multiple passports on the same flight.
    """
    valid_bookings = booking.filter(known("code_flight"))
    ticket_counts = (
        valid_bookings.filter(known("ticket_code"))
        .groupBy("code_flight", "ticket_code")
        .agg((F.min("passport") != F.max("passport")).alias("shared"))
        .groupBy("code_flight")
        .agg(
            F.count("*").alias("tickets"), F.count_if("shared").alias("shared_tickets")
        )
    )
    passenger_counts = valid_bookings.groupBy("code_flight").agg(
        F.count_distinct("passport").alias("passengers")
    )
    delay_minutes = (
        F.when(arrival_delay_micros() < 0, 0).otherwise(arrival_delay_micros()) / MINUTE
    )
    count_columns = ["tickets", "passengers", "shared_tickets"]
    return (
        flight.join(ticket_counts, "code_flight", "left")
        .join(passenger_counts, "code_flight", "left")
        .fillna(0, count_columns)
        .select(
            "code_flight",
            *count_columns,
            (F.col("passengers") * delay_minutes).alias("lost_passenger_minutes")
        )
    )


def passenger_connections(booking: DataFrame, flight: DataFrame) -> DataFrame:
    """Return each passenger's consecutive flights that connect at one airport with a planned layover of up to a day.

    A connection is flagged as missed if the time from actual landing to actual take-off is under 30 minutes.
    """
    outbound_columns = (
        "take_off_airport_id",
        "planed_take_off_time",
        "actual_take_off_time",
    )
    inbound_columns = (
        "code_flight",
        "landing_airport_id",
        "planed_landing_time",
        "actual_landing_time",
    )
    bookings = (
        booking.filter(known("passport")).select("passport", "code_flight").distinct()
    )
    booked_flights = materialize(
        bookings.join(
            flight.filter(is_planned()).select(*outbound_columns, *inbound_columns),
            "code_flight",
        )
    )
    previous_leg = running.previous(F.struct(*inbound_columns))
    legs = scan(
        booked_flights,
        ["passport"],
        ["planed_take_off_time", "code_flight"],
        inbound=previous_leg,
    )

    planned_layover_micros = micros_between(
        "inbound.planed_landing_time", "planed_take_off_time"
    )
    actual_layover_minutes = minutes_between(
        "inbound.actual_landing_time", "actual_take_off_time"
    )
    is_same_airport = F.col("inbound.landing_airport_id") == F.col(
        "take_off_airport_id"
    )
    return legs.filter(
        is_same_airport & planned_layover_micros.between(0, MAX_LAYOVER)
    ).select(
        "passport",
        F.col("inbound.code_flight").alias("inbound_flight"),
        F.col("code_flight").alias("outbound_flight"),
        F.col("take_off_airport_id").alias("airport_id"),
        (planned_layover_micros / MINUTE).alias("planned_minutes"),
        actual_layover_minutes.alias("actual_minutes"),
        (actual_layover_minutes < MIN_CONNECTION_MINUTES).alias("missed"),
    )


def run_flight_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets and passengers on every flight."""
    return count_flight_passengers(**read_tables(spark, data_dir, "flight", "booking"))


def run_passenger_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger connections and flag the missed ones based on actual flight times."""
    return passenger_connections(**read_tables(spark, data_dir, "booking", "flight"))
