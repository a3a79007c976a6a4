"""Inserts, updates and id assignment for keyed tables, expressed as transformations of immutable DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from airside.functions.columns import (
    first_by,
    null_as_false,
    known,
    last_by,
    null_as_zero,
)
from airside.operators import running
from airside.operators.timeline import Timeline, scan_table

# Boolean column that marks a change as a delete of its key (a tombstone).
DELETED = "_deleted"

# Maximum number of batch keys pushed down to a scan as literals, and of range predicates covering them.
LISTED_KEYS = 4096
KEY_RANGES = 64
# Keys are split into IN lists of this size, which Parquet checks key by key if the session's threshold allows it.
MAX_IN_LIST_SIZE = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``.

    Spark cannot broadcast the left side of a left join, so looking up a small batch in a large table
    would shuffle the table. Filtering first means the table is only scanned, and most of it is skipped.
    """
    return build_key_filter(batch, key)(table)


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``filter_by_batch_keys`` for any number of tables, inspecting the batch only once.

    Up to ``LISTED_KEYS`` integer keys are pushed down to the scan as a predicate. Parquet checks them against
    each row group's Bloom filter and each page's min/max statistics: individually with the recommended
    settings, and otherwise as a few ranges. Other batches use a semi join, and the scan skips data outside
    their minimum and maximum key.
    """
    keys_df = batch.select(key).filter(known(key)).distinct()
    if (
        isinstance(keys_df.schema[key].dataType, IntegralType)
        and len(key_rows := keys_df.take(LISTED_KEYS + 1)) <= LISTED_KEYS
    ):
        key_predicate = _build_key_predicate(
            key, sorted(value for (value,) in key_rows)
        )
        return lambda table: table.filter(key_predicate)
    in_range = F.col(key).between(*get_min_max(batch, key))
    return (
        lambda table: table.filter(in_range)
        .join(keys_df, key, "left_semi")
        .select(*table.columns)
    )


def get_min_max(df: DataFrame, column: str) -> tuple:
    """Return the column's min and max, or two nulls. Timestamps keep their time zone regardless of the driver's."""
    (bounds,) = df.agg(F.min(column), F.max(column)).toArrow().to_pylist()
    return tuple(bounds.values())


def _build_key_predicate(key: str, values: list[int]) -> Column:
    """Build a predicate matching the ascending ``values``. Its range conditions exclude the widest gaps."""
    if not values:
        return F.lit(False)
    split_indices = nlargest(
        KEY_RANGES - 1, range(1, len(values)), key=lambda i: values[i] - values[i - 1]
    )
    index_ranges = pairwise([0, *sorted(split_indices), len(values)])
    ranges_sql = " OR ".join(
        f"{key} >= {values[start]} AND {key} <= {values[stop - 1]}"
        for start, stop in index_ranges
    )
    in_lists_sql = " OR ".join(
        f"{key} IN ({', '.join(map(str, chunk))})"
        for chunk in batched(values, MAX_IN_LIST_SIZE)
    )
    # Use a single SQL expression, because every literal created in Python costs a call into the JVM.
    return F.expr(f"({in_lists_sql}) AND ({ranges_sql})")


def flag_matches(
    df: DataFrame, table: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the non-null ``flag_col``, true if the row's key exists in ``table``, whose keys must be unique."""
    flagged_keys = table.select(*key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, list(key), "left").select(
        *df.columns, null_as_false(flag_col).alias(flag_col)
    )


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's first row in ``order``. Uses an aggregate, not a window, to reduce hot keys map-side."""
    return (
        df.groupBy(*key)
        .agg(first_by(F.struct(*df.columns), *order).alias("_row"))
        .select("_row.*")
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row in ``order``. See ``first_per_key``."""
    return (
        df.groupBy(*key)
        .agg(last_by(F.struct(*df.columns), *order).alias("_row"))
        .select("_row.*")
    )


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``source`` to each key's first row in ``order`` and drop keys that already exist in ``target``."""
    return (
        first_per_key(source, key, order)
        .join(target, list(key), "left_anti")
        .select(*source.columns)
    )


def resolve_keys(
    df: DataFrame, lookup: DataFrame, by: str, key: str, how: str = "left"
) -> DataFrame:
    """Look up ``key`` by joining on the column ``by``.

    Adds ``key``, which is null unless exactly one lookup row matches, and ``<key>_matches``, the number
    of matches. With ``how="inner"``, unmatched rows are dropped.
    """
    count_col = f"{key}_matches"
    matches_df = lookup.groupBy(by).agg(
        F.when(F.count("*") == 1, F.min(key)).alias(key), F.count("*").alias(count_col)
    )
    return df.join(matches_df, by, how).withColumn(count_col, null_as_zero(count_col))


def flag_inserts(
    source: DataFrame,
    target: DataFrame,
    timeline: Timeline,
    is_valid: Column,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true if the row is the first valid one for its key and that key is not in ``target``.

    Unlike ``get_rows_to_insert``, this keeps the skipped rows. ``timeline`` provides the key and sort order.
    """
    existing_keys = target.select(*timeline.by, F.lit(True).alias("_taken"))
    with_prior_valid = timeline.scan(
        source, _claimed=running.latest_before(F.when(is_valid, True))
    )
    joined_df = timeline.join(
        timeline.drop_copies(with_prior_valid), existing_keys, "left"
    )
    return joined_df.select(
        *source.columns,
        (is_valid & F.isnull("_claimed") & F.isnull("_taken")).alias(flag_col),
    )


def with_sequential_ids(
    df: DataFrame,
    id_column: str,
    after: int,
    order: Sequence[str],
    only: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting at ``after + 1``.

    If ``only`` is given, rows that fail that condition get a null id. The input is read more than once.
    """
    needs_id = F.lit(True) if only is None else only
    numbered_df = scan_table(df, order, **{id_column: running.count(needs_id)})
    return numbered_df.withColumn(id_column, F.when(needs_id, F.col(id_column) + after))


def get_updated_rows(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows that match ``changes``, overwritten with its non-key columns, including nulls."""
    update_cols = [name for name in changes.columns if name not in key]
    return target.drop(*update_cols).join(changes, list(key)).select(*target.columns)


def to_change_set(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` and include the ``DELETED`` flag, which defaults to false."""
    is_deleted = null_as_false(DELETED) if DELETED in df.columns else F.lit(False)
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema),
        is_deleted.alias(DELETED),
    )


def merge_changes(change_sets: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge successive change sets into one, keeping the latest change per key.

    Each change set must have at most one row per key (see ``to_change_set``).
    """
    if len(change_sets) == 1:
        return change_sets[0]
    all_changes = union_all(
        df.withColumn("_set", F.lit(index)) for index, df in enumerate(change_sets)
    )
    return (
        all_changes.groupBy(*key)
        .agg(last_by(F.struct(*change_sets[0].columns), "_set").alias("_row"))
        .select("_row.*")
    )


def apply_changes(
    target: DataFrame, change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the upserts and deletes of successive change sets applied."""
    unchanged_df = target.join(union_all(change_sets), list(key), "left_anti").select(
        *target.columns
    )
    return unchanged_df.unionByName(
        merge_changes(change_sets, key).filter(~F.col(DELETED)).select(*target.columns)
    )
