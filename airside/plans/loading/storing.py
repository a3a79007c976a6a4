"""Write exported tables in storage layouts optimized for lookups, updates, reports and joins."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.times import utc_month
from airside.operators.keyed import union_all
from airside.schema import DATABASE_TABLES
from airside.sources.layouts import get_layout
from airside.sources.warehouse import publishing

ROWS_PER_BUCKET = 10_000_000


def estimate_num_buckets(spark: SparkSession, tables: dict[str, DataFrame]) -> int:
    """Return a bucket count large enough for the largest bucketed table and to use every core.

    All bucketed tables share this count because bucketed joins need matching bucket counts.
    """
    max_row_count = max(
        (df.count() for name, df in tables.items() if get_layout(name).bucketed_by),
        default=0,
    )
    return max(
        math.ceil(max_row_count / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )


def count_rows_per_month(table_name: str, df: DataFrame) -> DataFrame:
    """Return the table's ``row_count`` per ``month``, which is null for rows without a month partition."""
    time_column = get_layout(table_name).month_of
    month = utc_month(time_column) if time_column else F.lit(None).cast("date")
    return df.groupBy(F.lit(table_name).alias("table_name"), month.alias("month")).agg(
        F.count("*").alias("row_count")
    )


def run_store_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the database tables in their month-partitioned, keyed and bucketed layouts and return the row counts.

    Rerun on the same output directory to compact accumulated changes into the tables. This also restores
    the status log's bucketing, which only benefits its join with the checks until the log is modified.
    """
    with publishing(spark, data_dir, output_dir) as warehouse:
        tables = {
            name: df
            for name in DATABASE_TABLES
            if (df := warehouse.find(name)) is not None
        }
        if not tables:
            raise FileNotFoundError(f"no database tables in {data_dir}")
        buckets = buckets or estimate_num_buckets(spark, tables)
        for name, df in tables.items():
            warehouse.replace(name, df, buckets)
    return union_all(
        count_rows_per_month(name, warehouse.read(name)) for name in tables
    )
