"""Bulk insert and update operations on declared tables.

If the table has a lookup key (see ``layouts``), a small batch scans little of it and writes only the changed rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from airside.operators.keyed import (
    get_rows_to_insert,
    filter_by_batch_keys,
    get_updated_rows,
    with_sequential_ids,
)
from airside.schema import TABLES
from airside.sources.tables import conform_schema
from airside.sources.warehouse import Warehouse


def read_matching_rows(
    warehouse: Warehouse, name: str, batch_df: DataFrame
) -> DataFrame:
    """Read the table rows that match ``batch_df`` on the first primary key column."""
    return filter_by_batch_keys(warehouse.read(name), batch_df, TABLES[name].key[0])


def insert_if_absent(
    warehouse: Warehouse, name: str, df: DataFrame, order: Sequence[str] = ()
) -> None:
    """Insert rows whose primary key is not yet in the table, deduplicating to the first row per key by ``order``."""
    existing_df = read_matching_rows(warehouse, name, df)
    warehouse.append(
        name, get_rows_to_insert(existing_df, df, TABLES[name].key, order or df.columns)
    )


def append_with_identity(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    order: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Assign the table's next sequential IDs by ``order``, append the rows and return them with their IDs.

    ``as_of`` fills omitted columns that default to the current time.
    """
    (id_column,) = TABLES[name].key
    with_ids_df = with_sequential_ids(df, id_column, warehouse.largest_id(name), order)
    warehouse.append(name, conform_schema(with_ids_df, name, as_of))
    return with_ids_df


def update_by_key(warehouse: Warehouse, name: str, updates_df: DataFrame) -> None:
    """Update rows by primary key, setting only the columns in ``updates_df``. Unmatched keys are ignored."""
    warehouse.upsert(
        name,
        get_updated_rows(
            read_matching_rows(warehouse, name, updates_df),
            updates_df,
            TABLES[name].key,
        ),
    )
