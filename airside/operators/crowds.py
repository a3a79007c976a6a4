"""Skew-resistant joins that spread a hot key's input and output rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName
from airside.operators.hot_keys import shuffle_partitions
from airside.sources.scratch import materialize

MEMBERS_PER_SHARE = 256


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left join to a lookup table with unique keys, salting the join key to spread its rows across all tasks.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    ``df`` is scanned twice, and ``spread_by`` should vary among rows with the same key.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join that salts ``left`` and replicates ``right`` for keys with many rows in ``right``.

    Such a key can be small on both sides and still dominate the output, which neither AQE nor
    an input row count would detect.
    """
    key = list(on)
    n_salts = F.ceil(F.count("*") / MEMBERS_PER_SHARE).alias("_shares")
    hot_keys = materialize(
        right.groupBy(*key).agg(n_salts).filter(F.col("_shares") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, key, "left").fillna(1, ["_shares"])

    salted = add_salt_count(left).withColumn(
        "_share", F.pmod(F.xxhash64(*left.columns), "_shares") + 1
    )
    replicated = add_salt_count(right).withColumn(
        "_share", F.explode(F.sequence(F.lit(1), "_shares"))
    )
    return salted.join(replicated, [*key, "_share"]).drop("_share", "_shares")
