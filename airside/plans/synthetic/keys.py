"""Generate primary keys and sample foreign keys without collecting them to the driver."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.functions.draws import SeededRandom
from airside.operators import running
from airside.operators.timeline import scan_table
from airside.sources.scratch import materialize

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class KeyPool:
    """A table's keys: ``size`` consecutive integers starting at ``first``, or the keys in ``listing`` if set."""

    size: int
    first: int = 1
    listing: DataFrame | None = None

    @staticmethod
    def of(df: DataFrame, key_column: str) -> "KeyPool":
        """Build a pool from a unique column. Only non-contiguous keys need an indexed lookup table."""
        size, min_key, max_key = df.agg(
            F.count(key_column), F.min(key_column), F.max(key_column)
        ).first()
        if not size:
            return KeyPool(0)
        if max_key - min_key + 1 == size:
            return KeyPool(size, min_key)
        indexed_keys = scan_table(
            df.select(F.col(key_column).alias("key")), ["key"], place=running.position()
        )
        return KeyPool(size, listing=materialize(indexed_keys))

    def draw(self, df: DataFrame, rng: SeededRandom, *columns: str) -> DataFrame:
        """Add foreign key columns sampled uniformly and independently; null if the pool is empty."""
        for column in columns:
            if not self.size:
                df = df.withColumn(column, F.lit(None).cast("long"))
            elif self.listing is None:
                df = df.withColumn(
                    column, rng.integer(column, self.first, self.first + self.size - 1)
                )
            else:
                with_key_index = df.withColumn(
                    "place", rng.integer(column, 1, self.size)
                )
                df = with_key_index.join(
                    self.listing.withColumnRenamed("key", column), "place"
                ).drop("place")
        return df


def generate_id_rows(spark: SparkSession, size: int, id_column: str) -> DataFrame:
    """Generate rows with ids 1 to ``size``, in enough partitions to use the cluster and keep tasks short."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(1, target_parallelism, size // _MAX_ROWS_PER_TASK)
    return spark.range(1, size + 1, numPartitions=num_partitions).toDF(id_column)


def generate_child_rows(
    parents: DataFrame, parent_key: str, child_count: Column, id_column: str
) -> tuple[DataFrame, KeyPool]:
    """Generate ``child_count`` rows per parent with contiguous ids from 1, and return them with their key pool.

    ``child_count`` must be at least 1.
    """
    child_counts = parents.select(parent_key, child_count.alias("children"))
    id_ranges = scan_table(
        child_counts, [parent_key], last_id=running.total("children")
    )
    child_ids = F.explode(
        F.sequence(F.col("last_id") - F.col("children") + 1, "last_id")
    )
    return id_ranges.select(child_ids.alias(id_column), parent_key), KeyPool(
        child_counts.agg(null_as_zero(F.sum("children"))).first()[0]
    )
