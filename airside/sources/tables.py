"""Build DataFrames with declared table schemas from Parquet exports, literal rows, or data in an older schema."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.functions.times import timestamp_literal
from airside.schema import TABLES, Field


def get_export_path(export_dir: str, table_name: str) -> str:
    """Return the path of a table's export, which is either a single Parquet file or a directory of them."""
    return f"{export_dir}/{table_name}.parquet"


def export_table(df: DataFrame, export_dir: str, table_name: str) -> None:
    """Export a table as plain Parquet for other tools. Fails if the export already exists."""
    df.write.parquet(get_export_path(export_dir, table_name))


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_literal_table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame with a table's declared schema."""
    return create_literal_df(spark, TABLES[table_name].struct, rows)


def conform_schema(
    df: DataFrame, table_name: str, as_of: datetime | None = None
) -> DataFrame:
    """Select, order and cast columns to match a table's declared schema.

    A missing column is filled with ``as_of`` (by default the current time) if it is declared to default
    to now, and with null otherwise. Raises ``ValueError`` if it is required and has no default.
    """
    input_columns = set(df.columns)

    def resolve_column(field: Field) -> Column:
        if field.name in input_columns:
            return F.col(field.name)
        if field.defaults_to_now:
            return timestamp_literal(as_of) if as_of else F.current_timestamp()
        if field.required:
            raise ValueError(
                f"rows for {table_name} lack the required column {field.name}"
            )
        return F.lit(None)

    return df.select(
        *(
            resolve_column(field).cast(field.data_type).alias(field.name)
            for field in TABLES[table_name].fields
        )
    )
