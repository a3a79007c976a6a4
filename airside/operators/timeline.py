"""Skew-resistant window functions and lookup joins that split hot keys across tasks.

A regular window sends all rows of a key to one task, and a single plane or hub may account for a third
of a table. A ``Timeline`` splits such keys into blocks of consecutive rows, evaluates the window per block,
and joins each block to a one-row summary of the others. Block boundaries are sampled and affect only
performance: for any boundaries, every row is kept and the result matches that of the regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.operators.hot_keys import (
    HotKeys,
    count_rows_per_bucket,
    find_hot_keys,
    estimate_num_partitions,
)
from airside.operators.running import SplitWindowFunction
from airside.sources.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """Partitions rows by key and sorts them in ascending order, nulls first. Null keys form their own group.

    Create an instance with ``Timeline.of``. Successive calls on the same instance share one shuffle. To do
    so they may add a helper column, which ``tidy`` drops.

    Attributes:
        partitions: Partition count for that shuffle, or ``None`` to defer to the session setting and AQE.
        lookups_fit: Whether there are known to be enough partitions for a task to hash its lookup partition in memory.
    """

    by: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None = None
    copies_by: str | None = None
    partitions: int | None = None
    lookups_fit: bool = False

    @staticmethod
    def of(
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        copies_by: str | None = None,
        task_rows: int | None = None,
        lookup: DataFrame | None = None,
    ) -> "Timeline":
        """Detect hot keys in ``df`` and choose their block boundaries.

        This counts the rows and, for large inputs, samples the ``by`` and ``order`` columns. Pass a
        DataFrame that is cheap to scan: it only needs to be representative of the data processed later.

        Args:
            order: Sort columns. Tied rows stay in the same block, so the last column should be unique.
            copies_by: For a feed, the id column shared by duplicate rows. It must be the last column of ``order``.
            task_rows: Target number of rows per task. AQE sizes tasks by compressed bytes, which makes
                them too large when the rows later become wide and are sorted several times.
            lookup: A DataFrame with as many rows as the largest table to be joined. If ``df`` needs several tasks,
                one more is added per ``task_rows`` lookup rows, so that ``join`` can hold each partition in memory.
        """
        bucket_sizes = count_rows_per_bucket(df, by)
        partitions = (
            estimate_num_partitions(df.sparkSession, sum(bucket_sizes), task_rows)
            if task_rows
            else None
        )
        if lookups_fit := partitions is not None and lookup is not None:
            partitions += lookup.count() // task_rows
        hot_keys = find_hot_keys(df, by, order, bucket_sizes, partitions)
        return Timeline(by, order, hot_keys, copies_by, partitions, lookups_fit)

    def drop_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate feed rows, keeping the first of each run of adjacent duplicates.

        Duplicates affect only totals and values taken from following rows. Call this right after an
        initial scan of any other kind so that Spark computes both in one pass.
        """
        if self.copies_by is None:
            return df
        df, window = self._in_blocks(df)
        flagged_df = df.withColumn(
            "_is_copy", F.lag(self.copies_by).over(window) == F.col(self.copies_by)
        )
        return flagged_df.filter(~null_as_false("_is_copy")).drop("_is_copy")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join to a lookup with few rows per key, replicating them to each block of a hot key."""
        if self.hot:
            (df, _), lookup = self._in_blocks(df), self.hot.once_per_block(lookup)
        if self.partitions:
            # Repartition both sides, or Spark may reshuffle the input to match the lookup's partitioning.
            df, lookup = self._dealt(df), self._dealt(lookup)
        if self.lookups_fit:
            # A hash join preserves row order. After a sort-merge join, the next scan would have to sort again.
            lookup = lookup.hint("shuffle_hash")
        return df.join(lookup, self._shuffle_key, how)

    def scan(self, df: DataFrame, **columns: SplitWindowFunction) -> DataFrame:
        """Add or replace columns by evaluating window functions over each key's rows.

        If there are hot keys, their rows are read eagerly to compute the block summaries.
        """
        df, window = self._in_blocks(df)
        if self.hot:
            # Repartition before the join to keep the carry-over values out of the shuffle.
            df = self.hot.join_per_block(self._dealt(df), self._carried(df, columns))
        elif self.partitions:
            df = self._dealt(df)
        window_exprs = {
            name: func.combine(
                func.within(window),
                F.col(f"_carried_{name}") if self.hot else F.lit(None),
            )
            for name, func in columns.items()
        }
        return df.withColumns(window_exprs).drop(
            *(f"_carried_{name}" for name in columns)
        )

    def tidy(self, df: DataFrame) -> DataFrame:
        """Drop the helper column that holds the block index."""
        return df.drop(self.hot.block) if self.hot else df

    @property
    def _shuffle_key(self) -> list[str]:
        return [*self.by, self.hot.block] if self.hot else list(self.by)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by key and block. Spark skips the shuffle if the data is already partitioned that way."""
        if self.partitions:
            return df.repartition(self.partitions, *self._shuffle_key)
        return df.repartition(*self._shuffle_key)

    def _in_blocks(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        if not self.hot:
            return df, Window.partitionBy(*self.by).orderBy(*self.order)
        if (
            self.copies_by
            and self.hot.has_long_ties
            and self.hot.block not in df.columns
        ):
            # A row has too many duplicates for one task, and only an aggregate removes them before the shuffle.
            df = df.dropDuplicates([*self.by, *self.order])
        return self.hot.with_block(df), Window.partitionBy(
            *self.by, self.hot.block
        ).orderBy(*self.order)

    def _carried(
        self, df: DataFrame, columns: dict[str, SplitWindowFunction]
    ) -> DataFrame:
        """Compute the values that each block of a hot key carries over from the key's other blocks."""
        sort_key = F.struct(*self.order)
        summaries = (
            df.filter(self.hot.may_be_hot)
            .groupBy(*self.by, self.hot.block)
            .agg(
                *(
                    func.summary(sort_key).alias(f"_carried_{name}")
                    for name, func in columns.items()
                )
            )
        )
        block_window = Window.partitionBy(*self.by).orderBy(self.hot.block)
        carry_exprs = {
            f"_carried_{name}": func.across(F.col(f"_carried_{name}"), block_window)
            for name, func in columns.items()
        }
        return materialize(self.hot.only_hot(summaries).withColumns(carry_exprs))


def scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **columns: SplitWindowFunction,
) -> DataFrame:
    """Run a single ``Timeline.scan``. ``df`` should be cheap to read more than once."""
    timeline = Timeline.of(df, by, order)
    return timeline.tidy(timeline.scan(df, **columns))


def scan_table(
    df: DataFrame, order: Sequence[str], **columns: SplitWindowFunction
) -> DataFrame:
    """Run ``scan`` over an entire table, treating it as a single hot key."""
    # Always 0. Spark would constant-fold a literal and then look up the block boundaries with a nested-loop join.
    keyed_df = df.withColumn("_table", F.pmod(F.hash(*order), F.lit(1)))
    return scan(keyed_df, ["_table"], order, **columns).drop("_table")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that salts hot keys by ranges of the unique column ``spread_by``.

    AQE splits a skewed join only if both sides come directly from a shuffle. Use this when
    they do not, typically because the lookup is aggregated by the join key.
    """
    timeline = Timeline.of(df, on, [spread_by])
    return timeline.tidy(timeline.join(df, lookup, how))
