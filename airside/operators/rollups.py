"""Incrementally maintained aggregates that support retractions.

Spark's streaming aggregates only support additions. Here, a batch also lists the entries it replaces. Counts are
adjusted by a signed delta. A maximum cannot be, so it is recomputed for any group that loses its latest entry,
gains no later one and is not left empty. Only the periods of those groups are read back.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import all_of, null_as_false, null_as_zero
from airside.operators.keyed import (
    DELETED,
    filter_by_batch_keys,
    union_all,
    get_min_max,
)
from airside.sources.scratch import materialize


@dataclass(frozen=True)
class Rollup:
    """Sums and a maximum per group. Entries and totals have the same columns.

    Attributes:
        period: The group's day or hour column, used to filter stored totals and entries. Never null.
        within: The remaining grouping columns. Never null.
        counts: The columns to sum. Every entry contributes to at least one.
        latest: The column whose maximum is kept.
    """

    period: str
    within: tuple[str, ...]
    counts: tuple[str, ...]
    latest: str

    def totals(self, entries: DataFrame) -> DataFrame:
        """Compute the totals from scratch."""
        sums = (F.sum(name).alias(name) for name in self.counts)
        return entries.groupBy(*self._group).agg(
            *sums, F.max(self.latest).alias(self.latest)
        )

    def corrections(
        self,
        totals: DataFrame,
        added: DataFrame,
        retracted: DataFrame,
        read_entries: Callable[..., DataFrame],
    ) -> DataFrame:
        """Return the upserts that bring the stored totals up to date. Groups left empty are flagged ``DELETED``.

        Args:
            retracted: Entries that are counted in ``totals`` but are no longer valid.
            read_entries: Given a first and last period, returns at least that range's entries, with the change applied.
        """
        deltas = materialize(self._changes(added, retracted))
        joined_df = deltas.join(
            filter_by_batch_keys(totals, deltas, self.period), self._group, "left"
        )
        sums = {
            name: null_as_zero(name) + F.col(f"_more_{name}") for name in self.counts
        }
        is_empty = all_of(total == 0 for total in sums.values())
        is_max_stale = null_as_false(
            F.col("_lost") == F.col(self.latest)
        ) & ~null_as_false(F.col("_gained") >= F.col("_lost"))
        updated_df = materialize(
            joined_df.select(
                *self._group,
                *(total.alias(name) for name, total in sums.items()),
                F.greatest(self.latest, "_gained").alias(self.latest),
                is_empty.alias(DELETED),
                (is_max_stale & ~is_empty).alias("_in_doubt"),
            )
        )
        return self._without_doubt(updated_df, read_entries).drop("_in_doubt")

    @property
    def _group(self) -> list[str]:
        return [self.period, *self.within]

    def _changes(self, added: DataFrame, retracted: DataFrame) -> DataFrame:
        signed_df = union_all(
            df.withColumn("_sign", F.lit(sign))
            for df, sign in ((added, 1), (retracted, -1))
        )
        return signed_df.groupBy(*self._group).agg(
            *(
                F.sum(F.col("_sign") * F.col(name)).alias(f"_more_{name}")
                for name in self.counts
            ),
            F.max(F.when(F.col("_sign") > 0, F.col(self.latest))).alias("_gained"),
            F.max(F.when(F.col("_sign") < 0, F.col(self.latest))).alias("_lost"),
        )

    def _without_doubt(
        self, updated_df: DataFrame, read_entries: Callable[..., DataFrame]
    ) -> DataFrame:
        stale_df = updated_df.filter("_in_doubt")
        first_period, last_period = get_min_max(stale_df, self.period)
        if first_period is None:
            return updated_df
        max_df = (
            read_entries(first_period, last_period)
            .groupBy(*self._group)
            .agg(F.max(self.latest).alias(self.latest))
        )
        recomputed_df = stale_df.drop(self.latest).join(max_df, self._group)
        return updated_df.filter(~F.col("_in_doubt")).unionByName(recomputed_df)
