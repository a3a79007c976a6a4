"""Column expressions for texts and arrays, and helpers for adding columns without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls coalesced to the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split a text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a higher-order array function is re-evaluated for every element,
    which makes the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(n log n), doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            return F.when(
                index >= stride, combine(F.get(acc, index - stride), value)
            ).otherwise(value)

        return F.transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def hash_struct(struct: Column) -> Column:
    """Hash a struct with any field types, for use as a deterministic tie-breaker when sorting."""
    return F.xxhash64(struct.cast("string"))


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``added_columns``, which replace any fields of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): F.col(name) for name in added_columns}).values()
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once regardless of downstream filters."""
    expanded_df = df.select(F.struct("*").alias("row"), F.inline(F.array(struct)))
    return unpack_columns(expanded_df, *expanded_df.columns[1:])
