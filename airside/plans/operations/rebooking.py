"""Rebook tickets from cancelled flights onto the next flight on the same route.

The replacement is found once per flight, using an as-of join on each route's schedule, and only the
rebooked tickets are written back.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label, null_as_false, known
from airside.functions.times import timestamp_literal, minutes_between
from airside.operators.asof import join_next
from airside.operators.keyed import last_per_key, union_all
from airside.plans.loading.bookings import load_tickets
from airside.sources.changes import update_by_key
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing

DEFAULT_NOW = datetime(2027, 1, 5, tzinfo=UTC)
REBOOKED = "rebooked"
MOVES_TABLE = "ticket_move"
STRANDED_TABLE = "stranded_ticket"

_ROUTE_KEY = ("take_off_airport_id", "landing_airport_id")
_DEPARTURE_ORDER = ("planed_take_off_time", "code_flight")


def is_cancelled(now: datetime) -> Column:
    """Return whether the flight was due to depart before ``now`` but has neither taken off nor landed. Never null."""
    is_overdue = null_as_false(F.col("planed_take_off_time") < timestamp_literal(now))
    return (
        is_overdue & F.isnull("actual_take_off_time") & F.isnull("actual_landing_time")
    )


def find_replacement_flights(
    flight: DataFrame, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each cancelled flight as ``old_flight``, with its replacement ``new_flight`` and the ``wait_minutes``.

    The replacement is the next scheduled, non-cancelled flight on the same route; ties are broken by lowest
    code. The ``outcome`` is ``rebooked`` if one exists, otherwise ``no_route`` or ``no_later_flight``.
    """
    cancelled = flight.filter(is_cancelled(now)).select(*_ROUTE_KEY, *_DEPARTURE_ORDER)
    operating = flight.filter(
        ~is_cancelled(now) & known("planed_take_off_time")
    ).select(*cancelled.columns)
    matched = join_next(
        cancelled,
        operating,
        by=_ROUTE_KEY,
        row_order=_DEPARTURE_ORDER,
        event_order=_DEPARTURE_ORDER,
        name="next",
        strict=True,
    )
    outcome = first_matching_label(
        {"no_route": ~known(*_ROUTE_KEY), "no_later_flight": F.isnull("next")},
        otherwise=REBOOKED,
    )
    return matched.select(
        F.col("code_flight").alias("old_flight"),
        F.col("next.code_flight").alias("new_flight"),
        outcome.alias("outcome"),
        minutes_between("planed_take_off_time", "next.planed_take_off_time").alias(
            "wait_minutes"
        ),
    )


def compute_rebooking_decisions(
    flight_ticket: DataFrame, flight: DataFrame, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each ``ticket_code`` on a cancelled flight, joined to that flight's row from ``find_replacement_flights``."""
    # Materialize first so that adaptive query execution can split a skewed flight's tickets across several tasks.
    replacements = materialize(find_replacement_flights(flight, now))
    tickets = flight_ticket.select(
        "ticket_code", F.col("code_flight").alias("old_flight")
    )
    return tickets.join(replacements, "old_flight").select(
        "ticket_code", *replacements.columns
    )


def rebook_tickets(warehouse: Warehouse, now: datetime = DEFAULT_NOW) -> None:
    """Rebook stored tickets that have a replacement flight, log the changes, and overwrite the stranded ticket table."""
    decisions = compute_rebooking_decisions(
        **warehouse.read_all("flight_ticket", "flight"), now=now
    )
    decisions = materialize(
        decisions.withColumn("version", F.lit(warehouse.version + 1))
    )
    rebooked = decisions.filter(F.col("outcome") == REBOOKED)
    update_by_key(
        warehouse,
        "flight_ticket",
        rebooked.select("ticket_code", F.col("new_flight").alias("code_flight")),
    )
    warehouse.append(MOVES_TABLE, rebooked)
    warehouse.replace(STRANDED_TABLE, decisions.filter(F.col("outcome") != REBOOKED))


def run_rebook_cancelled_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Load any new booking lines, and rebook tickets from cancelled flights onto the next flight on their route.

    Returns:
        The latest decision for every ticket that is stranded or was rebooked by this or an earlier run.
    """
    with publishing(spark, data_dir, output_dir) as warehouse:
        load_tickets(warehouse, warehouse.read("booking"))
        rebook_tickets(warehouse, now)
    decisions = union_all(warehouse.read_all(MOVES_TABLE, STRANDED_TABLE).values())
    return last_per_key(decisions, ["ticket_code"], ["version"]).drop("version")
