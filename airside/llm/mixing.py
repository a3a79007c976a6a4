"""Weighted sampling of sources into a training mix.

Each source's documents are sorted in a deterministic pseudo-random order and read in that order, over
multiple epochs if needed, until the source's word budget is met exactly. Uses only the DataFrame API.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.functions.exact import truncating_div
from airside.llm.columns import (
    WORD_PATTERN,
    hash_struct,
    pack_columns,
    make_struct,
    text_or_empty,
    unpack_columns,
    with_struct_fields,
)
from airside.operators import running
from airside.operators.hot_keys import shuffle_partitions
from airside.operators.timeline import scan
from airside.sources.scratch import materialize

_KEY_BITS = 62
_RANGES_PER_PARTITION = 8
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for how much of each source to sample.

    Attributes:
        weights: A mapping of source name to weight, where unlisted sources get weight 0; or a sequence
            of weights assigned round-robin to the sources in code-point order, with the null source last.
        size_factor: The size of the mix as a multiple of the corpus size.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to the
            other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    size_factor: float = 1.5
    max_epochs: int = 2

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.size_factor, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs at least one weight, and no negative numbers"
            )


def with_size_and_shuffle_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (the word count) and ``shuffle_key`` (a hash of the seed, ``doc_id`` and the text)."""
    return with_struct_fields(
        docs, make_struct(size=_size(text_or_empty()), shuffle_key=_shuffle_key(seed))
    )


def allocate_words(sized_df: DataFrame, recipe: MixRecipe = MixRecipe()) -> DataFrame:
    """Compute how many words to sample from each row of ``with_size_and_shuffle_key``. The text is not required.

    Shuffle keys are uniformly distributed, so their leading bits partition a source of any size into
    balanced ranges. A row's word offset is the total of the preceding ranges plus a running sum within its range.

    A null source is treated as a separate source, and a null or empty text has size 0. Duplicate rows are
    counted separately. Rows with the same id and text are ordered by a hash of their other columns.

    Returns:
        The input rows with their source's ``source_size`` and ``target``, and ``taken``, the number of words
        sampled across all epochs. Per source, ``taken`` sums to the target, rounded to a whole word.
    """
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(sized_df.sparkSession)
    ).bit_length()
    packed_df = pack_columns(
        sized_df,
        origin=F.struct("source"),
        key_range=F.shiftright("shuffle_key", _KEY_BITS - range_bits),
        key=F.col("shuffle_key"),
        size=F.col("size"),
    )
    range_sizes_df = materialize(
        packed_df.groupBy("origin", "key_range").agg(F.sum("size").alias("size"))
    )
    targets_df = _with_source_targets(
        range_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size")), recipe
    )
    range_offset = _exclusive_running_sum(
        "size", Window.partitionBy("origin").orderBy("key_range")
    )
    offsets_df = range_sizes_df.select(
        "origin", "key_range", range_offset.alias("range_start")
    ).join(targets_df, "origin")

    range_window = Window.partitionBy("origin", "key_range").orderBy(
        "key", hash_struct(F.col("row"))
    )
    row_offset = F.col("range_start") + _exclusive_running_sum("size", range_window)
    remainder = _word_budget() - _full_epoch_count() * F.col("source_size")
    taken = _full_epoch_count() * F.col("size") + F.least(
        "size", F.greatest(remainder - row_offset, F.lit(0))
    )
    allocated_df = packed_df.join(offsets_df, ["origin", "key_range"]).withColumn(
        "taken", taken
    )
    return unpack_columns(allocated_df, "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame, recipe: MixRecipe = MixRecipe(), seed: int = 0
) -> DataFrame:
    """Build the mix, with one row per document and zero-based ``epoch`` in which it is sampled.

    The document that exhausts a source's budget is truncated after the last sampled word. Documents with
    no words are dropped, empty input produces empty output, and an existing ``epoch`` column is overwritten.

    Allocation uses only document sizes and produces one row per source, holding the cutoff key of its last
    epoch. Documents are compared with that cutoff in place; only duplicates of the cutoff row are shuffled.
    """
    sizes_df = with_size_and_shuffle_key(
        docs.select("doc_id", "source", "text"), seed
    ).drop("doc_id", "text")
    cutoffs_df = materialize(
        _find_cutoffs(allocate_words(materialize(sizes_df), recipe))
    )
    packed_df = pack_columns(
        docs.filter(text_or_empty().rlike(WORD_PATTERN)),
        origin=F.struct("source"),
        key=_shuffle_key(seed),
    )
    is_cutoff = F.col("key") == F.col("stop_key")
    has_duplicates = F.col("stop_rows") > 1
    joined_df = packed_df.join(cutoffs_df, "origin").filter(
        ~(is_cutoff & has_duplicates)
    )
    if not cutoffs_df.filter(has_duplicates).isEmpty():
        joined_df = joined_df.unionByName(
            _split_cutoff_budget(
                packed_df.join(cutoffs_df.filter(has_duplicates), "origin").filter(
                    is_cutoff
                )
            )
        )

    num_epochs = F.col("whole_epochs") + (F.col("key") <= F.col("stop_key")).cast("int")
    exploded_df = joined_df.filter(num_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), (num_epochs - 1).cast("int")))
    )
    text = F.col("row.text")
    is_last = is_cutoff & (F.col("epoch") == F.col("whole_epochs"))
    truncated_text = F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, F.col("stop_words").cast("int")),
        "",
    )
    output_text = F.when(
        is_last & (F.col("stop_words") < _size(text)), truncated_text
    ).otherwise(text)
    return unpack_columns(
        exploded_df.filter(~is_last | (F.col("stop_words") > 0)).withColumn(
            "text", output_text
        ),
        "text",
        "epoch",
    )


def _size(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def _shuffle_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _KEY_BITS
    )


def _word_budget() -> Column:
    return F.round("target").cast("long")


def _full_epoch_count() -> Column:
    return truncating_div(_word_budget(), F.greatest("source_size", F.lit(1)))


def _find_cutoffs(allocated_df: DataFrame) -> DataFrame:
    """Return each source's ``whole_epochs`` and the last key of its partial epoch, or -1 if there is none.

    Also returns the number of rows with that key and the number of words the partial epoch takes from them.
    """
    partial_epoch_words = F.col("taken") - _full_epoch_count() * F.col("size")
    source_cols = F.struct("source").alias("origin"), _full_epoch_count().alias(
        "whole_epochs"
    )
    per_key_df = allocated_df.groupBy(*source_cols, "shuffle_key").agg(
        F.count("*").alias("rows"), F.sum(partial_epoch_words).alias("words")
    )
    sampled_key = F.when(F.col("words") > 0, F.col("shuffle_key"))
    return per_key_df.groupBy("origin", "whole_epochs").agg(
        F.coalesce(F.max(sampled_key), F.lit(-1)).alias("stop_key"),
        *(
            null_as_zero(F.max_by(name, sampled_key)).alias(f"stop_{name}")
            for name in ("rows", "words")
        ),
    )


def _split_cutoff_budget(duplicates_df: DataFrame) -> DataFrame:
    """For rows that share a source's cutoff key, reduce ``stop_words`` by the size of the preceding rows."""
    sort_keys = {
        "digest": hash_struct(F.col("row")),
        "serial": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(
        duplicates_df.withColumns(sort_keys | {"size": _size(F.col("row.text"))})
    )
    cumulative_df = scan(
        materialized_df, ["origin"], list(sort_keys), end=running.total("size")
    )
    remaining_words = F.col("stop_words") - (F.col("end") - F.col("size"))
    return cumulative_df.withColumn("stop_words", remaining_words).select(
        *duplicates_df.columns
    )


def _with_source_targets(sources_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Assuming that only the first k saturate gives a
    lower bound on the level that is exact for the correct k, so the true level is the maximum over all k.
    The unpartitioned windows hold only one row per source.
    """
    capacity = F.col("source_size") * float(recipe.max_epochs)
    weighted_df = sources_df.withColumns(
        {"weight": _source_weight(recipe), "capacity": capacity}
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide("capacity", "weight").asc_nulls_last(), "origin"
    )
    remaining_budget = recipe.size_factor * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("capacity", saturation_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", saturation_window
    )
    levels_df = weighted_df.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)),
    )
    target = F.least(
        "capacity", F.col("weight") * null_as_zero(F.max("level").over(global_window))
    )
    return levels_df.select("origin", "source_size", target.alias("target"))


def _source_weight(recipe: MixRecipe) -> Column:
    source = F.col("origin.source")
    if isinstance(recipe.weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in recipe.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in recipe.weights]),
        source_index % len(recipe.weights),
    )


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return null_as_zero(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
