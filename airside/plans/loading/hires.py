"""Append new hires to the employee table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label, known
from airside.functions.times import utc_date
from airside.operators.keyed import resolve_keys, with_sequential_ids
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.plans.staff import read_position_lookup
from airside.sources.journal import Journal
from airside.sources.scratch import materialize
from airside.sources.warehouse import publishing
from airside.vocabulary import HIRE

JOURNAL = Journal("hire", key="request_id", accepted="hired")


def evaluate_hire_requests(
    ops_request: DataFrame,
    airport: DataFrame,
    employee_position: DataFrame,
    last_employee_id: int,
) -> DataFrame:
    """Label each distinct hire request as ``missing_name``, ``invalid_position``, ``ambiguous_airport`` or ``hired``.

    Accepted hires get sequential employee ids, airport and position ids looked up by name, and the
    request date as their start date. An unknown airport name results in a null ``airport_id``.
    """
    hires = get_distinct_requests(
        ops_request, HIRE, "employee_name", "air_name", "position_name"
    )
    positions = employee_position.withColumnRenamed("name", "position_name")
    resolved_df = resolve_keys(hires, positions, by="position_name", key="position_id")
    resolved_df = resolve_keys(resolved_df, airport, by="air_name", key="airport_id")
    outcome = first_matching_label(
        {
            "missing_name": F.isnull("employee_name"),
            "invalid_position": known("position_name") & F.isnull("position_id"),
            "ambiguous_airport": F.col("airport_id_matches") > 1,
        },
        otherwise=JOURNAL.accepted,
    )
    is_hired = F.col("outcome") == JOURNAL.accepted
    evaluated_df = resolved_df.withColumn("outcome", outcome).select(
        *hires.columns,
        F.when(is_hired, F.col("airport_id")).alias("airport_id"),
        F.when(is_hired, F.col("position_id")).alias("position_id"),
        F.when(is_hired, utc_date("requested_at")).alias("getting_started"),
        "outcome",
    )
    return with_sequential_ids(
        materialize(evaluated_df),
        "employee_id",
        last_employee_id,
        REQUEST_ORDER,
        only=is_hired,
    )


def run_load_new_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested hires to the employee table and return each request's outcome."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        new_requests = JOURNAL.undecided(warehouse, warehouse.read("ops_request"))
        airport = warehouse.read("airport")
        positions = read_position_lookup(warehouse)
        evaluated_df = evaluate_hire_requests(
            new_requests, airport, positions, warehouse.largest_id("employee")
        )
        warehouse.append(
            "employee", JOURNAL.effective(JOURNAL.record(warehouse, evaluated_df))
        )
    return JOURNAL.read(warehouse).select(
        "request_id",
        "employee_id",
        "employee_name",
        "airport_id",
        "position_id",
        "getting_started",
        "outcome",
    )
