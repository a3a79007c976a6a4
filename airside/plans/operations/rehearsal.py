"""Dry-run the operations jobs and report the changes they would make."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, first_matching_label
from airside.operators.hot_keys import estimate_num_partitions
from airside.operators.keyed import union_all
from airside.plans.operations.dispatcher_assignment import run_assign_dispatchers
from airside.plans.operations.plane_updates import run_apply_plane_updates
from airside.plans.operations.runway_assignment import run_assign_runways
from airside.plans.operations.runway_guard import run_apply_runway_updates
from airside.plans.operations.runway_release import run_release_runways
from airside.plans.operations.transitions import get_updates_per_task
from airside.schema import TABLES
from airside.sources import scratch
from airside.sources.warehouse import publishing, read_table

CHANGES_TABLE = "rehearsed_change"
JOBS = (
    run_apply_plane_updates,
    run_release_runways,
    run_apply_runway_updates,
    run_assign_dispatchers,
    run_assign_runways,
)
MUTABLE_TABLES = (
    "plane",
    "runway",
    "flight",
    "status_log",
    "dispatcher_responsibility",
    "strip_log",
)


def diff_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``inserted`` and ``updated`` rows, with the changed column names and selected final values.

    Both versions are counted eagerly, so that the number of tasks grows with the table and task size stays bounded.
    """
    table, spark = TABLES[name], after.sparkSession
    (key,) = table.key
    if num_partitions := estimate_num_partitions(
        spark, max(before.count(), after.count()), get_updates_per_task(spark)
    ):
        # Each task sorts the full rows of both versions, but AQE sizes partitions by compressed bytes.
        before = before.repartition(num_partitions, key)
        after = after.repartition(num_partitions, key)

    def get_final_value(data_type: str, *candidates: str) -> Column:
        value = next(
            (F.col(column) for column in candidates if column in table.columns),
            F.lit(None),
        )
        return value.cast(data_type).alias(candidates[0])

    is_new = F.isnull("old")
    changed_columns = [
        F.when(is_distinct_from(column, f"old.{column}"), column)
        for column in sorted(table.columns)
    ]
    diff = after.join(
        before.select(key, F.struct("*").alias("old")), key, "left"
    ).select(
        F.lit(name).alias("table_name"),
        F.col(key).alias("row_key"),
        first_matching_label({"inserted": is_new}, otherwise="updated").alias(
            "change_kind"
        ),
        F.when(~is_new, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
        get_final_value("long", "plane_id"),
        get_final_value("long", "strip_id"),
        get_final_value("long", "dispatcher_id"),
        get_final_value("string", "status", "plane_state"),
    )
    return diff.filter(is_distinct_from("changed_columns", F.lit("")))


def run_rehearse_operations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the operations jobs in sequence and persist only the row-level diff.

    The jobs write their tables to a scratch directory, which is deleted afterwards even if they fail.
    """
    with publishing(spark, data_dir, output_dir) as warehouse, scratch.scope(
        spark
    ) as dry_run_dir:
        before = {name: read_table(spark, data_dir, name) for name in MUTABLE_TABLES}
        for job in JOBS:
            job(spark, data_dir, dry_run_dir)
        changes = (
            diff_table(name, df, read_table(spark, dry_run_dir, name))
            for name, df in before.items()
        )
        warehouse.replace(CHANGES_TABLE, union_all(changes))
        return warehouse.read(CHANGES_TABLE)
