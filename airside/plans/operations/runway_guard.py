"""Validate and apply external runway updates, which may change a runway's location but never its status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, first_matching_label, last_by
from airside.operators.keyed import flag_matches
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.sources.changes import update_by_key
from airside.sources.journal import Journal
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import RUNWAY_UPDATE

FORBIDDEN = "status_change_forbidden"
GUARD_JOURNAL = Journal("runway_guard", key="request_id", accepted="accepted")
UPDATE_JOURNAL = Journal("runway_update", key="request_id", accepted="applied")
ACCEPTED_TABLE = "runway_guard_accepted"
PROPOSED_COLUMNS = ("strip_id", "airport_id", "coordinates", "status")

_REJECTION_MESSAGE = "request %d may not change the status of runway %d"


class ForbiddenChangeError(RuntimeError):
    """Raised when a strict run finds a request to change a runway's status. Nothing is published."""


def guard_runway_status(
    ops_request: DataFrame, runway: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Label each proposed runway update as ``accepted``, ``unknown_strip`` or ``status_change_forbidden``.

    With ``strict``, a forbidden change fails the job instead.
    """
    return validate_proposed_updates(
        get_distinct_requests(ops_request, RUNWAY_UPDATE, *PROPOSED_COLUMNS),
        runway,
        strict=strict,
    )


def validate_proposed_updates(
    updates: DataFrame, runway: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Run the ``guard_runway_status`` check on deduplicated requests. It is a stateless lookup, so it supports streaming."""
    stored_statuses = runway.select(
        "strip_id", F.col("status").alias("stored_status"), F.lit(True).alias("exists")
    )
    outcome = first_matching_label(
        {
            "unknown_strip": F.isnull("exists"),
            FORBIDDEN: is_distinct_from("proposed_status", "stored_status"),
        },
        otherwise=GUARD_JOURNAL.accepted,
    )
    if strict:
        message = F.format_string(_REJECTION_MESSAGE, "request_id", "strip_id")
        outcome = F.when(outcome == FORBIDDEN, F.raise_error(message)).otherwise(
            outcome
        )
    return (
        updates.withColumnRenamed("status", "proposed_status")
        .join(stored_statuses, "strip_id", "left")
        .withColumn("outcome", outcome)
        .drop("exists")
    )


def evaluate_runway_updates(
    ops_request: DataFrame, runway: DataFrame, airport: DataFrame
) -> DataFrame:
    """Label each proposed runway update as ``applied``, or with the guard check or constraint it fails."""
    validated = flag_matches(
        guard_runway_status(ops_request, runway),
        airport,
        ["airport_id"],
        "airport_exists",
    )
    constraint_outcome = first_matching_label(
        {
            "missing_coordinates": F.isnull("coordinates"),
            "unknown_airport": ~F.col("airport_exists"),
        },
        otherwise=UPDATE_JOURNAL.accepted,
    )
    outcome = F.when(
        F.col("outcome") == GUARD_JOURNAL.accepted, constraint_outcome
    ).otherwise(F.col("outcome"))
    return validated.withColumn("outcome", outcome).drop("airport_exists")


def validate_and_store_runway_updates(
    warehouse: Warehouse, ops_request: DataFrame
) -> None:
    """Validate new requests with the status guard, and store accepted and rejected requests separately."""
    new_requests = GUARD_JOURNAL.undecided(warehouse, ops_request)
    decisions = GUARD_JOURNAL.record(
        warehouse, guard_runway_status(new_requests, warehouse.read("runway"))
    )
    warehouse.append(ACCEPTED_TABLE, GUARD_JOURNAL.effective(decisions))


def merge_runway_updates(warehouse: Warehouse, ops_request: DataFrame) -> DataFrame:
    """Merge new requests into the runway table and return them with their outcomes.

    Each runway takes the values of its latest valid request, even if that was processed in a previous run.
    """
    new_requests = UPDATE_JOURNAL.undecided(warehouse, ops_request)
    decisions = UPDATE_JOURNAL.record(
        warehouse,
        evaluate_runway_updates(
            new_requests, **warehouse.read_all("runway", "airport")
        ),
    )
    latest_updates = (
        UPDATE_JOURNAL.effective(UPDATE_JOURNAL.read(warehouse))
        .groupBy("strip_id")
        .agg(
            last_by(F.struct("airport_id", "coordinates"), *REQUEST_ORDER).alias(
                "proposal"
            )
        )
    )
    update_by_key(warehouse, "runway", latest_updates.select("strip_id", "proposal.*"))
    return decisions


def run_guard_runway_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate runway updates and quarantine those that try to change a status.

    With ``strict``, any such request fails the job, even one quarantined by a previous run.
    """
    with publishing(spark, data_dir, output_dir) as warehouse:
        validate_and_store_runway_updates(warehouse, warehouse.read("ops_request"))
        if strict and (
            violation := GUARD_JOURNAL.read(warehouse)
            .filter(F.col("outcome") == FORBIDDEN)
            .first()
        ):
            raise ForbiddenChangeError(
                _REJECTION_MESSAGE % (violation.request_id, violation.strip_id)
            )
    decisions = GUARD_JOURNAL.read(warehouse)
    return decisions.select(
        "request_id", "strip_id", "proposed_status", "stored_status", "outcome"
    )


def run_apply_runway_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge valid updates into the runway table and return the runways with their request counts."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        merge_runway_updates(warehouse, warehouse.read("ops_request"))
    is_applied = F.col("outcome") == UPDATE_JOURNAL.accepted
    counts = (
        UPDATE_JOURNAL.read(warehouse)
        .groupBy("strip_id")
        .agg(
            F.count_if(is_applied).alias("updates_applied"),
            F.count_if(~is_applied).alias("updates_refused"),
        )
    )
    return (
        warehouse.read("runway")
        .select(
            "strip_id",
            "airport_id",
            "coordinates.latitude",
            "coordinates.longitude",
            "status",
        )
        .join(counts, "strip_id", "left")
        .fillna(0, ["updates_applied", "updates_refused"])
    )
