"""Deletes that preserve referential integrity, with ON DELETE CASCADE and ON DELETE RESTRICT semantics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label, known, null_as_zero
from airside.operators import running
from airside.operators.keyed import DELETED, union_all
from airside.operators.timeline import Timeline
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.plans.loading.lookups import seed_lookups
from airside.schema import TABLES, get_referencing_fields
from airside.sources.journal import Journal
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import DELETE_EMPLOYEE, DELETE_PLANE, DUTY_CODES, POSITIONS

JOURNAL = Journal("delete_request", key="request_id", accepted="deleted")
ATTEMPTS_TABLE = "lookup_deletion"

_DELETE_REQUESTS = {"plane": DELETE_PLANE, "employee": DELETE_EMPLOYEE}
_LOOKUP_KEYS = {"employee_position": tuple(POSITIONS), "duty": DUTY_CODES}


def blocking_rows(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Return each ``row_key`` of a table with the number of non-cascading references to it in ``tables``."""
    parent_keys = tables[table_name].select(
        F.col(TABLES[table_name].key[0]).alias("row_key"), F.lit(True).alias("own")
    )
    references = [
        tables[child].select(F.col(field.name).alias("row_key"))
        for child, field in get_referencing_fields(table_name)
        if child in tables and not field.cascades
    ]
    return (
        union_all([parent_keys, *references])
        .groupBy("row_key")
        .agg(
            F.max("own").alias("own"),
            F.count_if(F.isnull("own")).alias("blocking_rows"),
        )
        .filter("own")
        .drop("own")
    )


def delete_rows(
    tables: Mapping[str, DataFrame], table_name: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the table and its cascading child tables without the rows that match a ``row_key`` in ``keys``."""
    cascading = [
        (child, field.name)
        for child, field in get_referencing_fields(table_name)
        if child in tables and field.cascades
    ]
    return {
        table: tables[table].join(
            keys.select("row_key"), F.col(column) == F.col("row_key"), "left_anti"
        )
        for table, column in [(table_name, TABLES[table_name].key[0]), *cascading]
    }


def cascade_delete(
    tables: Mapping[str, DataFrame], table_name: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return all ``tables`` after cascade-deleting each unblocked ``row_key`` in ``keys`` from ``table_name``."""
    deletable_keys = blocking_rows(tables, table_name).filter(
        F.col("blocking_rows") == 0
    )
    keys_to_delete = deletable_keys.join(keys.select("row_key").distinct(), "row_key")
    return {**tables, **delete_rows(tables, table_name, keys_to_delete)}


def evaluate_delete_requests(
    ops_request: DataFrame, tables: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    """Classify plane or employee delete requests, in request order, as ``not_found``, ``blocked`` or ``deleted``."""
    kind = _DELETE_REQUESTS[table_name]
    keyed = ops_request.filter(F.col("kind") == kind).withColumn(
        "row_key", F.col(TABLES[table_name].key[0])
    )
    timeline = Timeline.of(keyed, ["row_key"], REQUEST_ORDER)
    requests = timeline.join(
        get_distinct_requests(keyed, kind, "row_key"),
        blocking_rows(tables, table_name),
        "left",
    )
    outcome = first_matching_label(
        {
            "blocked": F.col("blocking_rows") > 0,
            JOURNAL.accepted: known("blocking_rows") & (F.col("turn") == 1),
        },
        otherwise="not_found",
    )
    return timeline.scan(requests, turn=running.position()).select(
        "request_id",
        F.lit(table_name).alias("table_name"),
        "row_key",
        outcome.alias("outcome"),
        null_as_zero("blocking_rows").alias("blocking_rows"),
    )


def _read_with_child_tables(
    warehouse: Warehouse, table_name: str
) -> dict[str, DataFrame]:
    return warehouse.read_all(
        table_name, *(child for child, _ in get_referencing_fields(table_name))
    )


def _simulate_lookup_deletions(warehouse: Warehouse, lookup_name: str) -> DataFrame:
    """Simulate deleting each lookup row independently, write the remaining rows, and summarize each attempt.

    The remaining rows are written to ``<table>_after_<lookup_name>_deletion``, with the attempted key as ``attempt``.
    """
    tables = _read_with_child_tables(warehouse, lookup_name)
    blocking_counts = materialize(blocking_rows(tables, lookup_name))
    is_deletable = F.col("blocking_rows") == 0
    simulations = {
        key: delete_rows(
            tables,
            lookup_name,
            blocking_counts.filter(is_deletable & (F.col("row_key") == key)),
        )
        for key in _LOOKUP_KEYS[lookup_name]
    }
    for table in (lookup_name, "position_duty"):
        remaining = union_all(
            result[table].withColumn("attempt", F.lit(key))
            for key, result in simulations.items()
        )
        warehouse.replace(f"{table}_after_{lookup_name}_deletion", remaining)

    links = tables["position_duty"]
    (link_column,) = (
        field.name
        for field in TABLES["position_duty"].foreign_keys
        if field.references == lookup_name
    )
    staff_counts = (
        warehouse.read("employee")
        .groupBy("position_id")
        .agg(F.count("*").alias("staff"))
    )
    affected_counts = (
        links.join(staff_counts, "position_id", "left")
        .groupBy(F.col(link_column).alias("row_key"))
        .agg(F.count("*").alias("links"), F.sum("staff").alias("staff"))
    )
    return blocking_counts.join(affected_counts, "row_key", "left").select(
        F.lit(lookup_name).alias("table_name"),
        F.col("row_key").cast("string"),
        first_matching_label({"deleted": is_deletable}, otherwise="blocked").alias(
            "outcome"
        ),
        "blocking_rows",
        (
            links.agg(F.count("*")).scalar()
            - null_as_zero(F.when(is_deletable, F.col("links")))
        ).alias("links_left"),
        null_as_zero(F.when(is_deletable, F.col("staff"))).alias("employees_affected"),
    )


def run_restricted_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested planes and employees, unless other rows still reference them."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        pending = JOURNAL.undecided(warehouse, warehouse.read("ops_request"))
        outcomes = union_all(
            evaluate_delete_requests(
                pending, _read_with_child_tables(warehouse, name), name
            )
            for name in _DELETE_REQUESTS
        )
        accepted_deletes = JOURNAL.effective(JOURNAL.record(warehouse, outcomes))
        for name in _DELETE_REQUESTS:
            is_deleted = (F.col("table_name") == name) & (
                F.col("row_key") == F.col(TABLES[name].key[0])
            )
            rows_to_delete = warehouse.read(name).join(
                accepted_deletes, is_deleted, "left_semi"
            )
            warehouse.upsert(name, rows_to_delete.withColumn(DELETED, F.lit(True)))
    return JOURNAL.read(warehouse)


def run_cascade_delete_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how deleting each position and each duty would affect position-duty links and employees."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        seed_lookups(warehouse)
        warehouse.replace(
            ATTEMPTS_TABLE,
            union_all(
                _simulate_lookup_deletions(warehouse, name) for name in _LOOKUP_KEYS
            ),
        )
    return warehouse.read(ATTEMPTS_TABLE)
