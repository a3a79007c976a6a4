"""Rebuild a consistent database from table snapshots taken at different times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.operators.keyed import union_all
from airside.plans.integrity.constraints import with_constraint_violations
from airside.plans.loading.lookups import build_lookup_tables
from airside.schema import (
    CORE_TABLES,
    DATABASE_TABLES,
    LOOKUP_TABLES,
    TABLES,
    group_by_dependency_level,
)
from airside.sources.warehouse import Warehouse, publishing


def _quarantine(table_name: str) -> str:
    return f"{table_name}_quarantine"


def _read_source_tables(source: Warehouse, *, all_tables: bool) -> dict[str, DataFrame]:
    return {
        name: source.read(name)
        for name in DATABASE_TABLES
        if name in CORE_TABLES
        or (all_tables and name not in LOOKUP_TABLES and source.find(name) is not None)
    }


def _load_tier(warehouse: Warehouse, snapshots: dict[str, DataFrame]) -> None:
    """Load tables whose parent tables are already loaded: quarantine invalid rows, then write the rest unchanged."""
    parent_tables = warehouse.read_all(
        *{field.references for name in snapshots for field in TABLES[name].foreign_keys}
    )
    for name, df in snapshots.items():
        warehouse.replace(
            _quarantine(name),
            with_constraint_violations(df, name, parent_tables).filter(
                F.array_size("faults") > 0
            ),
        )
    for name, df in snapshots.items():
        key_columns = list(TABLES[name].key)
        warehouse.replace(
            name,
            df.filter(known(*key_columns)).join(
                warehouse.read(_quarantine(name)), key_columns, "left_anti"
            ),
        )


def _count_table_rows(
    warehouse: Warehouse, name: str, snapshot: DataFrame
) -> DataFrame:
    dfs_by_metric = {
        "rows_read": snapshot,
        "rows_loaded": warehouse.read(name),
        "rows_rejected": warehouse.read(_quarantine(name)),
    }
    flags_df = union_all(
        df.select(F.lit(True).alias(metric)) for metric, df in dfs_by_metric.items()
    )
    return flags_df.select(
        F.lit(name).alias("table_name"),
        *(F.count(metric).alias(metric) for metric in dfs_by_metric),
    )


def run_rebuild_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    all_tables: bool = False,
) -> DataFrame:
    """Drop and rebuild the operations database from table snapshots, enforcing all declared constraints.

    Foreign keys are validated against the rows already loaded, so rejections cascade. Rejected rows are
    written to ``<table>_quarantine`` with their constraint violations. The old database stays readable
    until the new one is complete.

    Args:
        all_tables: Besides the nine core tables, also rebuild any hangars, positions, tickets and passengers.

    Returns:
        The number of rows read, loaded and rejected for each source table.
    """
    snapshots = _read_source_tables(
        Warehouse.existing(spark, data_dir), all_tables=all_tables
    )
    with publishing(spark, data_dir, output_dir) as warehouse:
        warehouse.drop_all()
        for name, df in build_lookup_tables(spark).items():
            warehouse.replace(name, df)
        for tier in group_by_dependency_level(snapshots):
            _load_tier(warehouse, {name: snapshots[name] for name in tier})
    return union_all(
        _count_table_rows(warehouse, name, snapshot)
        for name, snapshot in snapshots.items()
    )
