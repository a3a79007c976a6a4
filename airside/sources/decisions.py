"""Changelogs of decisions that late-arriving data can retract.

Logs are append-only. An entry's ``action`` records whether a decision was added or withdrawn, and ``merge`` is the
number of the input batch that produced it. Consumers can read incrementally by tracking the last number they saw.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import all_of, first_by, last_by
from airside.operators.keyed import filter_by_batch_keys
from airside.sources.warehouse import Warehouse

ADDED = "added"
WITHDRAWN = "withdrawn"


def is_withdrawn() -> Column:
    """Return a predicate that matches entries withdrawing a decision."""
    return F.col("action") == WITHDRAWN


def compute_net_entries(
    entries_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Collapse each decision's entries into at most one net change, assuming that their actions alternate.

    A net withdrawal keeps the first entry, which holds the previous values. A net addition keeps the last entry.
    """
    entry = F.struct(*entries_df.columns)
    first_last_df = entries_df.groupBy(*key_columns).agg(
        first_by(entry, "merge").alias("first"), last_by(entry, "merge").alias("last")
    )
    net_entry = F.when(F.col("last.action") == ADDED, F.col("last")).otherwise(
        F.col("first")
    )
    return (
        first_last_df.filter(F.col("first.action") == F.col("last.action"))
        .select(net_entry.alias("net"))
        .select("net.*")
    )


@dataclass(frozen=True)
class DecisionLog:
    """An append-only decision log stored in ``table``.

    Attributes:
        key: The columns that identify a decision. The first must be a number that increases over time.
    """

    table: str
    key: tuple[str, ...]

    def standing(self, warehouse: Warehouse) -> DataFrame:
        """Return the active decisions (added and not later withdrawn), without ``action`` and ``merge``."""
        entries_df = warehouse.read(self.table)
        withdrawn_df = entries_df.filter(is_withdrawn()).toDF(
            *(f"_{name}" for name in entries_df.columns)
        )
        join_condition = all_of(
            F.col(name) == F.col(f"_{name}") for name in self.key
        ) & (F.col("_merge") > F.col("merge"))
        return (
            entries_df.filter(F.col("action") == ADDED)
            .join(withdrawn_df, join_condition, "left_anti")
            .drop("action", "merge")
        )

    def after(self, warehouse: Warehouse, merge_id: int) -> DataFrame:
        """Return the entries from merges after ``merge_id``, skipping the directories of older merges."""
        if not merge_id:
            return warehouse.read(self.table)
        new_entries_df = warehouse.rows_from(self.table, "merge", merge_id + 1)
        return (
            warehouse.read(self.table).limit(0)
            if new_entries_df is None
            else new_entries_df
        )

    def withdrawals(self, warehouse: Warehouse, invalidated_df: DataFrame) -> DataFrame:
        """Build withdrawal entries for the active decisions matching ``invalidated_df``, which supplies ``merge``."""
        candidates_df = filter_by_batch_keys(
            self.standing(warehouse), invalidated_df, self.key[0]
        )
        matched_df = candidates_df.join(
            invalidated_df.select(*self.key, "merge"), list(self.key)
        )
        return matched_df.withColumn("action", F.lit(WITHDRAWN))
