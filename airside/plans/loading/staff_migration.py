"""Migrate staff to a database that uses different position ids."""

from collections.abc import Mapping
from itertools import count
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.plans.operations.dispatcher_assignment import (
    JOURNAL,
    run_assign_dispatchers,
)
from airside.plans.reports.dispatchers import run_dispatcher_workload
from airside.plans.reports.mechanics import run_mechanic_performance
from airside.plans.staff import read_position_lookup, remap_position_ids
from airside.sources.tables import create_literal_table
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import POSITION_NAMES

TARGET_POSITIONS = MappingProxyType({"pilot": 1, "dispatcher": 2})


def migrate_positions(
    warehouse: Warehouse, target_positions: Mapping[str, int]
) -> None:
    """Remap position ids to the target's ids, matching by name, and update all foreign keys.

    Standard positions missing from the target get sequential ids after its highest id.
    """
    if len(set(target_positions.values())) < len(target_positions):
        raise ValueError("two positions of the target share an id")
    missing_names = [name for name in POSITION_NAMES if name not in target_positions]
    ids_by_name = {
        **target_positions,
        **dict(
            zip(missing_names, count(max(target_positions.values(), default=0) + 1))
        ),
    }
    old_lookup = read_position_lookup(warehouse)
    new_lookup = create_literal_table(
        warehouse.spark,
        "employee_position",
        [(id_, name) for name, id_ in ids_by_name.items()],
    )
    for name in ("employee", "position_duty"):
        if (df := warehouse.find(name)) is not None:
            warehouse.replace(name, remap_position_ids(df, old_lookup, new_lookup))
    warehouse.replace("employee_position", new_lookup)


def run_migrate_staff_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_positions: Mapping[str, int] = TARGET_POSITIONS,
) -> DataFrame:
    """Remap the position ids, then run the staff reports and the dispatcher assignment on the result.

    Returns:
        One row per employee with the new position, the reported flight and check counts, and the number
        of new assignments.
    """
    with publishing(spark, data_dir, output_dir) as target:
        migrate_positions(target, target_positions)
    assignments = JOURNAL.effective(
        run_assign_dispatchers(spark, data_dir, target.root)
    )
    assignment_counts = assignments.groupBy(
        F.col("dispatcher_id").alias("employee_id")
    ).agg(F.count("*").alias("assignments"))
    return (
        target.read("employee")
        .join(
            target.read("employee_position").withColumnRenamed("name", "position_name"),
            "position_id",
            "left",
        )
        .join(run_dispatcher_workload(spark, target.root), "employee_id", "left")
        .join(run_mechanic_performance(spark, target.root), "employee_id", "left")
        .join(assignment_counts, "employee_id", "left")
        .fillna(0, ["assignments"])
        .select(
            "employee_id",
            "position_id",
            "position_name",
            "all_accompaniment",
            "total_checks",
            "assignments",
        )
    )
