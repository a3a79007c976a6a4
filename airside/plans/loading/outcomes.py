"""Load outcomes for feed rows inserted sequentially into a table with a unique key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import any_of, first_matching_label
from airside.operators.keyed import flag_inserts
from airside.operators.timeline import Timeline
from airside.schema import TABLES

LOADED = "loaded"


def is_missing_required_value(table_name: str, columns: Collection[str]) -> Column:
    """Return a condition that is true when any of ``columns`` is null but required by the table schema."""
    required_columns = [
        field.name for field in TABLES[table_name].fields if field.required
    ]
    return any_of(F.isnull(name) for name in required_columns if name in columns)


def with_load_outcome(
    df: DataFrame,
    target_df: DataFrame,
    timeline: Timeline,
    rejection_reason: Column,
    taken: str,
) -> DataFrame:
    """Deduplicate the rows and add an ``outcome`` column.

    The outcome is ``rejection_reason`` if it is not null, the ``taken`` label if the key already exists,
    and ``loaded`` otherwise. ``timeline`` must be partitioned by the target's key and ordered by the
    feed's row number.
    """
    flagged_df = flag_inserts(
        df, target_df, timeline, rejection_reason.isNull(), "inserted"
    )
    outcome = F.coalesce(
        rejection_reason,
        first_matching_label({LOADED: F.col("inserted")}, otherwise=taken),
    )
    return flagged_df.select(*df.columns, outcome.alias("outcome"))
