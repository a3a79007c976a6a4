"""Planes, runways and mechanics with no recorded activity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.keyed import union_all
from airside.plans.flights import get_actual_movements
from airside.plans.staff import read_normalized_tables_from_dir
from airside.vocabulary import MECHANIC


def _find_idle_entities(
    entity_type: str,
    entities: DataFrame,
    activity: DataFrame,
    join_key: str,
    airport_column: str,
) -> DataFrame:
    return entities.join(
        activity.select(join_key).distinct(), join_key, "left_anti"
    ).select(
        F.lit(entity_type).alias("entity"),
        F.col(join_key).alias("entity_id"),
        F.col(airport_column).alias("airport_id"),
    )


def find_missing_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return planes with no flights, runways with no actual movements, and mechanics with no checks."""
    mechanics = tables["employee"].filter(F.col("position_id") == MECHANIC)
    check_entries = tables["status_log"].join(
        tables["mechanical_check"].select("note_id").distinct(), "note_id"
    )
    return union_all(
        [
            _find_idle_entities(
                "plane",
                tables["plane"],
                tables["flight"],
                "plane_id",
                "base_airport_id",
            ),
            _find_idle_entities(
                "runway",
                tables["runway"],
                get_actual_movements(tables["flight"]),
                "strip_id",
                "airport_id",
            ),
            _find_idle_entities(
                "mechanic", mechanics, check_entries, "employee_id", "airport_id"
            ),
        ]
    )


def run_missing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle planes, runways and mechanics."""
    table_names = (
        "plane",
        "runway",
        "employee",
        "flight",
        "status_log",
        "mechanical_check",
    )
    return find_missing_activity(
        read_normalized_tables_from_dir(spark, data_dir, *table_names)
    )
