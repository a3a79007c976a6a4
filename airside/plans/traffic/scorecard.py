"""Per-airport scorecard of traffic, ticket, runway, fleet and staff counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.operators.keyed import union_all
from airside.plans.flights import is_landing, is_takeoff, get_actual_movements
from airside.plans.staff import read_normalized_tables_from_dir
from airside.vocabulary import DISPATCHER, FREE, MECHANIC


def _build_fact_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union movements, tickets, runways, planes and employees into fact rows with an airport ID and per-measure flags."""

    def select_flags(
        df: DataFrame, airport_column: str, **flags: Column | bool
    ) -> DataFrame:
        return df.select(
            F.col(airport_column).alias("airport_id"),
            *(F.lit(flags[name]).alias(name) for name in flags)
        )

    departed_flights = tables["flight"].filter(known("actual_take_off_time"))
    departed_bookings = (
        tables["booking"]
        .filter(known("ticket_code"))
        .join(departed_flights, "code_flight")
    )
    tickets = departed_bookings.select("take_off_airport_id", "ticket_code").distinct()
    is_dispatcher = F.col("position_id") == DISPATCHER
    is_mechanic = F.col("position_id") == MECHANIC
    return union_all(
        [
            select_flags(
                get_actual_movements(tables["flight"]),
                "airport_id",
                departures=is_takeoff(),
                arrivals=is_landing(),
            ),
            select_flags(tickets, "take_off_airport_id", departing_tickets=True),
            select_flags(
                tables["runway"],
                "airport_id",
                runways=True,
                free_runways=F.col("status") == FREE,
            ),
            select_flags(tables["plane"], "base_airport_id", based_planes=True),
            select_flags(
                tables["employee"],
                "airport_id",
                dispatchers=is_dispatcher,
                mechanics=is_mechanic,
            ),
        ]
    )


def build_airport_scorecard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of counts per airport.

    Departures and arrivals count actual movements only. A ticket is counted once for each airport
    that one of its flights took off from.
    """
    facts = _build_fact_rows(tables)
    measure_columns = facts.drop("airport_id").columns
    airport_counts = facts.groupBy("airport_id").agg(
        *(F.count_if(name).alias(name) for name in measure_columns)
    )
    movements_per_dispatcher = F.try_divide(
        F.col("departures") + F.col("arrivals"), "dispatchers"
    )
    return (
        tables["airport"]
        .select("airport_id", "air_name")
        .join(airport_counts, "airport_id", "left")
        .fillna(0, measure_columns)
        .withColumn("movements_per_dispatcher", movements_per_dispatcher)
    )


def run_airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's traffic, ticket, runway, fleet and staff counts."""
    table_names = ("airport", "runway", "plane", "employee", "flight", "booking")
    return build_airport_scorecard(
        read_normalized_tables_from_dir(spark, data_dir, *table_names)
    )
