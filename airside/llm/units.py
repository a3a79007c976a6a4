"""Count text units, such as words or byte n-grams, and sum a per-unit value for each text.

The unit table grows with the corpus, so it is never broadcast in full. A bounded number of the most
frequent units are broadcast and looked up map-side. Only the remaining rare units are joined, once per
text that contains them. That join grows with the corpus but has no hot keys. The combined sums are exact.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.functions.columns import null_as_false, known, null_as_zero
from airside.llm.batches import (
    map_texts,
    release_memory,
    configure_worker_import_path,
    slice_texts,
)
from airside.llm.columns import make_struct, text_or_empty
from airside.llm.ragged import to_list_array
from airside.sources.scratch import materialize

MAX_FREQUENT_UNITS = 2**19

_COUNT_COLUMNS = ("occurrences", "count")
_ROWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class UnitSplitter:
    """A tokenizer that splits texts into units of bounded size.

    Attributes:
        split: Returns all units in an array of texts, along with the index of each unit's source text.
        data_type: The Spark type of a unit.
    """

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    data_type: str


@dataclass(frozen=True)
class UnitModel:
    """A splitter and a materialized ``table`` with the ``count_units`` columns plus each unit's ``log10_p``."""

    units: UnitSplitter
    table: DataFrame


def count_units(
    docs: DataFrame, splitters: Sequence[UnitSplitter], is_training: Column
) -> list[DataFrame]:
    """Return one DataFrame of ``unit``, ``occurrences`` and ``count`` per splitter.

    ``occurrences`` covers all rows, while ``count`` covers only rows where ``is_training`` is true.
    The texts are scanned once for all splitters, and the counts are materialized.
    """
    # Each splitter gets its own typed column, which is null in rows produced by the other splitters.
    unit_columns = {
        f"unit_{index}": splitter for index, splitter in enumerate(splitters)
    }
    ddl_fields = (
        f"{name} {splitter.data_type}" for name, splitter in unit_columns.items()
    )
    schema = StructType.fromDDL(
        ", ".join([*ddl_fields, "occurrences long, count long"])
    )
    arrow_schema = to_arrow_schema(schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, splitter in unit_columns.items():
                yield from _pad_to_schema(
                    _count_batch_units(batch, splitter).rename_columns({"unit": name}),
                    arrow_schema,
                )
                release_memory()

    configure_worker_import_path(docs.sparkSession)
    texts = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text"),
        null_as_false(is_training).alias("trains"),
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    counts = materialize(
        texts.mapInArrow(count_batches, schema).groupBy(*unit_columns).agg(*sums)
    )
    return [
        counts.where(known(name)).select(F.col(name).alias("unit"), *_COUNT_COLUMNS)
        for name in unit_columns
    ]


def sum_over_units(
    docs: DataFrame,
    models: Mapping[str, UnitModel],
    frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Replace ``text`` with one struct per model: ``n_units``, ``n_known`` (units with a count above 0) and ``log10_p``.

    Each model must contain every unit in the texts. The texts are scanned once for all models.

    Args:
        docs: A ``text`` column, with any other columns packed into ``row``.
        frequent_units: The maximum number of units to broadcast per model. Does not affect the results.
    """
    split_fns = {name: model.units.split for name, model in models.items()}
    lookup_tables = {
        name: _collect_most_frequent(model.table, frequent_units)
        for name, model in models.items()
    }
    broadcast = docs.sparkSession.sparkContext.broadcast(lookup_tables)

    def sum_frequent_units(texts: pa.Array) -> dict:
        sums = {
            name: _compute_partial_sums(*fn(texts), len(texts), broadcast.value[name])
            for name, fn in split_fns.items()
        }
        release_memory()
        return sums

    schema = ", ".join(
        f"{name} struct<n_units: long, n_known: long, log10_p: double, "
        f"rare: array<struct<unit: {model.units.data_type}, times: long>>>"
        for name, model in models.items()
    )
    summed = map_texts(docs, sum_frequent_units, schema).drop("text")
    # The row ids distinguish duplicate rows. Materializing them keeps them stable across task retries.
    result = partial_sums = materialize(
        summed.withColumn("serial", F.monotonically_increasing_id())
    )
    for name, model in models.items():
        rare_units = partial_sums.select("serial", F.inline(f"{name}.rare")).join(
            model.table, "unit"
        )
        freq = F.col("times")
        rare_sums = make_struct(
            n_known=F.sum(F.when(F.col("count") > 0, freq)),
            log10_p=F.sum(freq * F.col("log10_p")),
        )
        totals = {
            field: F.col(f"{name}.{field}") + null_as_zero(f"rest.{field}")
            for field in ("n_known", "log10_p")
        }
        joined = result.join(
            rare_units.groupBy("serial").agg(rare_sums.alias("rest")), "serial", "left"
        )
        result = joined.withColumn(
            name, make_struct(n_units=F.col(f"{name}.n_units"), **totals)
        ).drop("rest")
    return result.drop("serial")


def select_top_frequency_buckets(
    df: DataFrame, frequency_col: str, max_rows: int
) -> DataFrame:
    """Select the highest log-scale frequency buckets that fit entirely within ``max_rows``. There are at most 127 buckets."""
    bucket = F.floor(2 * F.log2(frequency_col))
    min_bucket = float("inf")
    total_rows = 0
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        if (total_rows := total_rows + size) <= max_rows:
            min_bucket = bucket_id
    return df.where(bucket >= min_bucket)


def _count_batch_units(batch: pa.RecordBatch, splitter: UnitSplitter) -> pa.Table:
    partial_counts = [
        _build_count_table(splitter.split(texts)[0], is_training)
        for is_training in (True, False)
        for texts in slice_texts(
            batch["text"].filter(pc.equal(batch["trains"], is_training))
        )
    ]
    release_memory()
    grouped = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    merged = grouped.aggregate([("occurrences", "sum"), ("count", "sum")])
    return merged.rename_columns(["unit", "occurrences", "count"])


def _build_count_table(units: pa.Array, is_training: bool) -> pa.Table:
    unit, occurrences = pc.value_counts(units).flatten()
    return pa.table(
        {
            "unit": unit,
            "occurrences": occurrences,
            "count": pc.multiply(occurrences, int(is_training)),
        }
    )


def _pad_to_schema(table: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield the table as record batches matching ``schema``, filling missing columns with nulls."""
    for batch in table.to_batches(_ROWS_PER_BATCH):
        null_columns = {
            field.name: pa.nulls(batch.num_rows, field.type) for field in schema
        }
        yield pa.record_batch(
            null_columns | dict(zip(batch.column_names, batch.columns, strict=True))
        )


def _collect_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    frequent = select_top_frequency_buckets(df, "occurrences", limit).select(
        "unit", "log10_p", (F.col("count") > 0).alias("known")
    )
    return frequent.toArrow().combine_chunks()


def _compute_partial_sums(
    units: pa.Array, text_indices: np.ndarray, n_texts: int, lookup_table: pa.Table
) -> pa.StructArray:
    """Return each text's sums over the units in ``lookup_table``, plus counts of its remaining rare units."""
    lookup_indices = (
        pc.index_in(units, value_set=lookup_table["unit"])
        .fill_null(lookup_table.num_rows)
        .to_numpy()
    )
    rare_indices = np.flatnonzero(lookup_indices == lookup_table.num_rows)

    def sum_per_text(column: str) -> np.ndarray:
        return np.bincount(
            text_indices,
            np.append(lookup_table[column].to_numpy(), 0.0)[lookup_indices],
            n_texts,
        )

    sums = {
        "n_units": np.bincount(text_indices, minlength=n_texts),
        "n_known": sum_per_text("known").astype(np.int64),
        "log10_p": sum_per_text("log10_p"),
        "rare": _count_units_per_text(
            units.take(rare_indices), text_indices[rare_indices], n_texts
        ),
    }
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))


def _count_units_per_text(
    units: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct units, with their occurrence counts in ``times``."""
    encoded = units.dictionary_encode()
    keys, counts = np.unique(
        text_indices * len(units) + encoded.indices.to_numpy(), return_counts=True
    )
    text_index, unit_index = np.divmod(keys, len(units))
    unit_counts = pa.StructArray.from_arrays(
        [encoded.dictionary.take(unit_index), counts], ["unit", "times"]
    )
    return to_list_array(unit_counts, np.bincount(text_index, minlength=n_texts))
