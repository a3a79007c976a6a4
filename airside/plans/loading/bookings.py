"""Load raw booking lines into the ticket and passenger tables with row-by-row insert semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import any_of, first_matching_label, known
from airside.operators.keyed import (
    flag_matches,
    filter_by_batch_keys,
    with_sequential_ids,
)
from airside.operators.timeline import Timeline
from airside.plans.loading.outcomes import (
    LOADED,
    is_missing_required_value,
    with_load_outcome,
)
from airside.schema import PASSENGER_COLUMNS
from airside.sources.journal import Journal
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing

TICKET_JOURNAL = Journal("ticket_line", key="line_id", accepted=LOADED)
PASSENGER_JOURNAL = Journal("passenger_line", key="line_id", accepted=LOADED)
TICKET_COLUMNS = ("ticket_code", "code_flight", "line_id", "booked_at")


def evaluate_ticket_lines(
    booking: DataFrame, flight: DataFrame, flight_ticket: DataFrame
) -> DataFrame:
    """Label each distinct booking line as ``missing_code``, ``unknown_flight``, ``exists`` or ``loaded``.

    A line without a flight is valid. A rejected line does not reserve its ticket code, so a later line
    may still load that code.
    """
    lines = flag_matches(
        booking.select(*TICKET_COLUMNS), flight, ["code_flight"], "flight_exists"
    )
    rejection_reason = first_matching_label(
        {
            "missing_code": F.isnull("ticket_code"),
            "unknown_flight": known("code_flight") & ~F.col("flight_exists"),
        }
    )
    ticket_timeline = Timeline.of(
        booking, ["ticket_code"], ["line_id"], copies_by="line_id"
    )
    return with_load_outcome(
        lines, flight_ticket, ticket_timeline, rejection_reason, taken="exists"
    ).drop("flight_exists")


def evaluate_passenger_lines(
    booking: DataFrame,
    flight_ticket: DataFrame,
    passenger: DataFrame,
    last_passenger_id: int,
) -> DataFrame:
    """Validate each distinct line with passenger data and assign a new ``passenger_id`` to the ``loaded`` ones.

    Rejected lines are labelled ``missing_value``, ``unknown_ticket`` or ``duplicate_passport``. Passengers
    may share a ticket or have none.
    """
    lines = booking.filter(any_of(map(known, PASSENGER_COLUMNS))).select(
        "line_id", "ticket_code", *PASSENGER_COLUMNS
    )
    lines = flag_matches(lines, flight_ticket, ["ticket_code"], "ticket_exists")
    rejection_reason = first_matching_label(
        {
            "missing_value": is_missing_required_value("passenger", PASSENGER_COLUMNS),
            "unknown_ticket": known("ticket_code") & ~F.col("ticket_exists"),
        }
    )
    passport_timeline = Timeline.of(
        booking, ["passport"], ["line_id"], copies_by="line_id"
    )
    evaluated_df = with_load_outcome(
        lines,
        passenger,
        passport_timeline,
        rejection_reason,
        taken="duplicate_passport",
    )
    materialized_df = materialize(evaluated_df.drop("ticket_exists"))
    return with_sequential_ids(
        materialized_df,
        "passenger_id",
        last_passenger_id,
        ["line_id"],
        only=F.col("outcome") == LOADED,
    )


def load_tickets(
    warehouse: Warehouse, booking: DataFrame, flight: DataFrame | None = None
) -> None:
    """Insert tickets from unprocessed booking lines. After the initial load, only the batch's keys are looked up.

    Args:
        flight: The valid ``code_flight`` values. Defaults to the stored flight table.
    """
    new_lines = TICKET_JOURNAL.undecided(warehouse, booking)
    flight = warehouse.read("flight") if flight is None else flight
    tickets = warehouse.read("flight_ticket")
    if warehouse.find("flight_ticket") is not None:
        flight = filter_by_batch_keys(flight, new_lines, "code_flight")
        tickets = filter_by_batch_keys(tickets, new_lines, "ticket_code")
    evaluated_df = evaluate_ticket_lines(new_lines, flight, tickets)
    warehouse.append(
        "flight_ticket",
        TICKET_JOURNAL.effective(TICKET_JOURNAL.record(warehouse, evaluated_df)),
    )


def load_passengers(warehouse: Warehouse, booking: DataFrame) -> None:
    """Insert passengers from unprocessed booking lines. Their tickets must be loaded first."""
    new_lines = PASSENGER_JOURNAL.undecided(warehouse, booking)
    tables = warehouse.read_all("flight_ticket", "passenger")
    evaluated_df = evaluate_passenger_lines(
        new_lines, **tables, last_passenger_id=warehouse.largest_id("passenger")
    )
    warehouse.append(
        "passenger",
        PASSENGER_JOURNAL.effective(PASSENGER_JOURNAL.record(warehouse, evaluated_df)),
    )


def run_load_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the booking lines into the ticket table and return each line's outcome."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        load_tickets(warehouse, warehouse.read("booking"))
    return TICKET_JOURNAL.read(warehouse).select(
        "line_id", "ticket_code", "code_flight", "outcome"
    )


def run_load_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the booking lines into the ticket and passenger tables and return each passenger's outcome."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        booking = warehouse.read("booking")
        load_tickets(warehouse, booking)
        load_passengers(warehouse, booking)
    outcomes = PASSENGER_JOURNAL.read(warehouse)
    return outcomes.select(
        "line_id", "passenger_id", "passport", "passenger_name", "outcome"
    )
