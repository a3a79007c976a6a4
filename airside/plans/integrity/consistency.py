"""Checks for rows that satisfy all declared constraints but contradict another table or end before they start."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.keyed import union_all
from airside.plans.integrity.constraints import find_rule_violations
from airside.plans.staff import read_normalized_tables_from_dir
from airside.schema import TABLES
from airside.vocabulary import DISPATCHER

# Foreign keys to join on per table, each mapped to the prefix that rules use for the parent table's columns.
_REFERENCE_ALIASES = {
    "flight": {
        "strip_take_off_id": "take_off_runway",
        "strip_landing_id": "landing_runway",
    },
    "strip_log": {"strip_id": "runway"},
    "mechanical_check": {"note_id": "entry"},
    "dispatcher_responsibility": {"dispatcher_id": "employee"},
}

# Violation conditions per table. A null value or a missing parent row never triggers a violation.
_CONSISTENCY_RULES = {
    "flight": {
        "take_off_runway": "take_off_runway_airport_id != take_off_airport_id",
        "landing_runway": "landing_runway_airport_id != landing_airport_id",
        "time_order": "actual_landing_time < actual_take_off_time",
    },
    "strip_log": {
        "runway_airport": "runway_airport_id != airport_id",
        "time_order": "let_go_time < destination_time",
    },
    "mechanical_check": {
        "entry_plane": "entry_plane_id != plane_id",
        "time_order": "checking_end < checking_start",
    },
    "dispatcher_responsibility": {
        "dispatcher_position": f"employee_position_id != {DISPATCHER}",
        "dispatcher_airport": "employee_airport_id != airport_id",
        "time_order": "end_time < start_time",
    },
}


def _with_referenced_rows(
    tables: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    df = tables[table_name]
    for field in TABLES[table_name].foreign_keys:
        if prefix := _REFERENCE_ALIASES[table_name].get(field.name):
            parent = tables[field.references]
            prefixed = parent.toDF(*(f"{prefix}_{column}" for column in parent.columns))
            parent_key = F.col(f"{prefix}_{TABLES[field.references].key[0]}")
            df = df.join(prefixed, F.col(field.name) == parent_key, "left")
    return df


def check_cross_table_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each input row and consistency rule it violates."""

    def find_violations(table_name: str, rules: Mapping[str, str]) -> DataFrame:
        conditions = {rule: F.expr(condition) for rule, condition in rules.items()}
        violations = find_rule_violations(
            _with_referenced_rows(tables, table_name), table_name, conditions
        )
        return violations.select("table_name", "constraint_name", "row_key")

    return union_all(
        find_violations(name, rules) for name, rules in _CONSISTENCY_RULES.items()
    )


def run_check_cross_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that contradict another table or whose end time precedes their start time."""
    tables = read_normalized_tables_from_dir(
        spark, data_dir, *_CONSISTENCY_RULES, "runway", "status_log", "employee"
    )
    return check_cross_table_consistency(tables)
