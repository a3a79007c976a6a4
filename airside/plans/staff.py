"""Normalize employee position ids by position name, since the ids can differ between databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.sources.layouts import Period
from airside.sources.tables import create_literal_table
from airside.sources.warehouse import Warehouse
from airside.vocabulary import POSITIONS


def build_standard_positions(spark: SparkSession) -> DataFrame:
    """Build the standard ``employee_position`` lookup table."""
    return create_literal_table(spark, "employee_position", POSITIONS.items())


def read_position_lookup(warehouse: Warehouse) -> DataFrame:
    """Read the ``employee_position`` table, falling back to the standard lookup if it does not exist."""
    lookup = warehouse.find("employee_position")
    return build_standard_positions(warehouse.spark) if lookup is None else lookup


def remap_position_ids(
    df: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Map ``position_id`` from the old lookup to the new one by position name; null if missing from either."""
    id_mapping = old_lookup.join(
        new_lookup.withColumnRenamed("position_id", "new_id"), "name"
    )
    remapped = df.join(id_mapping, "position_id", "left").withColumn(
        "position_id", F.col("new_id")
    )
    return remapped.select(*df.columns)


def read_normalized_tables(
    warehouse: Warehouse, *table_names: str, period: Period | None = None
) -> dict[str, DataFrame]:
    """Read tables by name, remapping ``employee`` to the standard position ids that reports and rules expect.

    For tables partitioned by month, partitions outside ``period`` are pruned.
    """
    tables = {name: warehouse.read(name, period) for name in table_names}
    if (
        "employee" in tables
        and (lookup := warehouse.find("employee_position")) is not None
    ):
        tables["employee"] = remap_position_ids(
            tables["employee"], lookup, build_standard_positions(warehouse.spark)
        )
    return tables


def read_normalized_tables_from_dir(
    spark: SparkSession, data_dir: str, *table_names: str, period: Period | None = None
) -> dict[str, DataFrame]:
    """Call ``read_normalized_tables`` on a directory of table exports or a job's output directory."""
    return read_normalized_tables(
        Warehouse.existing(spark, data_dir), *table_names, period=period
    )
