"""Detect hot keys that are too large for one task and split them into blocks of consecutive rows.

A block is about a quarter of an average shuffle partition. There are therefore only a few blocks per shuffle
partition regardless of table size, so tables with one row per hot key or block can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.columns import all_of, null_as_zero

# A key is hot when its row count exceeds both the average shuffle partition size and this setting.
HOT_KEY_ROWS_SETTING = "spark.airside.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_BUCKETS_PER_PARTITION = 4
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32
_block_column_counter = count()


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and their block boundaries. All rows of any other key are assigned to block 0.

    Attributes:
        block: Name of the column that holds the zero-based block index within each key.
        cuts: The ``by`` columns of each hot key, plus ``_cuts``, the sort keys at which new blocks start.
        may_be_hot: A simple predicate that keeps all rows of hot keys and can be pushed down to a scan.
        nullable: The ``by`` columns that are null in at least one hot key.
        has_long_ties: Whether rows with equal sort keys, which cannot be split, fill an entire block.
    """

    by: Sequence[str]
    order: Sequence[str]
    block: str
    cuts: DataFrame
    most_cuts: int
    may_be_hot: Column
    nullable: frozenset[str]
    has_long_ties: bool

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the block index using a binary search of the key's boundaries, unrolled to stay within codegen."""
        if self.block in df.columns:
            return df
        block = F.col(self.block)
        sort_key = F.struct(*self.order)
        df = self._join(df, self.cuts, self.by, "left").withColumn(self.block, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_block = block + 2**bit
            reaches_boundary = F.try_element_at("_cuts", candidate_block) <= sort_key
            df = df.withColumn(
                self.block, F.when(reaches_boundary, candidate_block).otherwise(block)
            )
        # The explode leaves the rows unchanged and acts as an optimizer barrier. Without it, Spark would
        # inline the search steps into the block expression, tripling its size with every step.
        return df.drop("_cuts").withColumn(self.block, F.explode(F.array(block)))

    def once_per_block(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every block of its key."""
        block_index = F.explode(
            F.sequence(F.lit(0), null_as_zero(F.array_size("_cuts")))
        )
        return (
            self._join(df, self.cuts, self.by, "left")
            .withColumn(self.block, block_index)
            .drop("_cuts")
        )

    def only_hot(self, df: DataFrame) -> DataFrame:
        """Return only the rows that belong to hot keys."""
        return self._join(df, self.cuts.select(*self.by), self.by, "left_semi")

    def join_per_block(self, df: DataFrame, per_block_df: DataFrame) -> DataFrame:
        """Left join to a table with one row per hot key block, broadcasting it to avoid a shuffle."""
        return self._join(df, per_block_df, [*self.by, self.block], "left")

    def _join(
        self, df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        aliases = {name: f"_hot_{name}" for name in on}
        join_condition = all_of(
            (
                F.equal_null(name, alias)
                if name in self.nullable
                else F.col(name) == F.col(alias)
            )
            for name, alias in aliases.items()
        )
        return df.join(
            F.broadcast(small_df.withColumnsRenamed(aliases)), join_condition, how
        ).drop(*aliases.values())


def count_rows_per_bucket(df: DataFrame, by: Sequence[str]) -> list[int]:
    """Count the rows in each hash bucket of the key, using a few buckets per shuffle partition."""
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *by),
        F.lit(_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)),
    )
    return [size for _, size in df.groupBy(bucket).count().collect()]


def find_hot_keys(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket_sizes: Sequence[int],
    partitions: int | None = None,
) -> HotKeys | None:
    """Detect hot keys from a sample, returning ``None`` if there are none.

    Args:
        bucket_sizes: The result of ``count_rows_per_bucket``. No key is larger than its bucket, so sampling
            is skipped when all buckets are small.
        partitions: Number of partitions the rows are distributed over, if different from the session setting.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    threshold = max(
        min_rows, sum(bucket_sizes) // max(partitions or 0, shuffle_partitions(spark))
    )
    if max(bucket_sizes, default=0) <= threshold:
        return None

    # Collect the boundaries to the driver so that every stage and retried task uses the same ones.
    boundaries_df = _sample_cuts(df, by, order, threshold)
    boundaries = boundaries_df.toArrow()
    if not boundaries.num_rows:
        return None
    return HotKeys(
        by,
        order,
        block=f"_block_{next(_block_column_counter)}",
        cuts=spark.createDataFrame(boundaries, boundaries_df.schema).drop("_tied"),
        most_cuts=max(len(key_boundaries) for key_boundaries in boundaries["_cuts"]),
        may_be_hot=all_of(_build_isin_filter(name, boundaries[name]) for name in by),
        nullable=frozenset(name for name in by if boundaries[name].null_count),
        has_long_ties=any(boundaries["_tied"].to_pylist()),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces any."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, task_rows: int
) -> int | None:
    """Return enough partitions to hold about ``task_rows`` rows each and use every core; ``None`` if one suffices."""
    if row_count <= task_rows:
        return None
    return max(
        ceil(row_count / task_rows),
        min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
    )


def _sample_cuts(
    df: DataFrame, by: Sequence[str], order: Sequence[str], threshold: int
) -> DataFrame:
    """Sample evenly spaced block boundaries for each key estimated to have more than ``threshold`` rows."""
    rows_per_block = max(1, threshold // _BLOCKS_PER_PARTITION)
    stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
    return (
        df.select(*by, *order)
        .sample(fraction=stride / rows_per_block, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        .filter(F.col("_rank") % stride == 0)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .filter(F.array_size("_cuts") >= _BLOCKS_PER_PARTITION)
        .withColumn(
            "_tied",
            F.array_max(
                F.transform(
                    "_cuts", lambda boundary, i: boundary == F.get("_cuts", i + 1)
                )
            ),
        )
    )


def _build_isin_filter(name: str, values: pa.ChunkedArray) -> Column:
    """Build a filter that keeps at least the rows with these values. Structs have no literals and are not filtered."""
    if pa.types.is_nested(values.type):
        return F.lit(True)
    in_values = F.col(name).isin(values.drop_null().unique().to_pylist())
    return in_values | F.isnull(name) if values.null_count else in_values
