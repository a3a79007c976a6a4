"""Measure text changes with ``multiset_hash`` fingerprints, between consecutive documents or after a suffix edit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.llm.columns import make_struct, text_or_empty, with_struct_fields
from airside.llm.multiset_hash import (
    remove_from_fingerprint,
    add_to_fingerprint,
    estimate_similarity,
    split_paragraphs,
    with_fingerprints,
)
from airside.operators.hot_keys import shuffle_partitions

_BLOCKS_PER_PARTITION = 16


def compare_with_edit(edits: DataFrame) -> DataFrame:
    """Add ``edited_fingerprint`` for the text with its new ending, and ``near_edited``, its similarity to the original.

    Only the paragraphs affected by the edit are hashed. Null text parts are treated as empty, and duplicate
    rows get the same result. Empty input returns no rows. Existing columns with these two names are overwritten.

    Args:
        edits: Rows with ``kept`` (the unchanged prefix), ``old_ending``, ``new_ending`` and the
            ``fingerprint`` of the original text, which is ``kept`` followed by ``old_ending``.
    """

    def get_affected_paragraphs(ending_col: str) -> Column:
        return split_paragraphs(
            F.concat_ws("", F.substring_index("kept", "\n", -1), ending_col)
        )

    edited_fingerprint = add_to_fingerprint(
        remove_from_fingerprint(
            F.col("fingerprint"), get_affected_paragraphs("old_ending")
        ),
        get_affected_paragraphs("new_ending"),
    )
    updated_df = with_struct_fields(
        edits, make_struct(edited_fingerprint=edited_fingerprint)
    )
    return updated_df.withColumn(
        "near_edited",
        estimate_similarity(F.col("fingerprint"), F.col("edited_fingerprint")),
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document with the next one in ``doc_id`` order, wrapping around from the last to the first.

    Returns only ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and the similarity ``near_next``.
    Null texts are treated as empty, null ids sort last, ties are broken by text, and duplicate rows are
    adjacent. Empty input returns no rows. Ids are split into range blocks, and the rows at each block's
    lower bound are replicated to the previous block, so texts are shuffled only once.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    sort_key = F.coalesce("doc_id", F.lit(2**63 - 1))
    boundaries = _sample_block_boundaries(docs.select(sort_key.alias("place")))
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").cast(
        "array<long>"
    )

    def binary_search_step(block: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, block + stride) <= sort_key, block + stride
        ).otherwise(block)

    block_id = F.aggregate(
        F.lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))]),
        F.lit(0),
        binary_search_step,
    )
    replica_block_id = F.when(
        F.get(boundary_array, block_id) == sort_key,
        F.pmod(block_id - 1, F.lit(len(boundaries))),
    )
    blocked_df = docs.select(
        "*",
        F.posexplode(F.array_compact(F.array(block_id, replica_block_id))).alias(
            "lent", "block"
        ),
    )
    block_window = Window.partitionBy("block").orderBy(
        "lent", F.asc_nulls_last("doc_id"), "text"
    )
    lead_columns = {
        f"next_{name}": F.lead(name).over(block_window)
        for name in ("text", "fingerprint")
    }
    paired_df = (
        with_fingerprints(blocked_df.repartition("block"))
        .withColumns(lead_columns)
        .filter(F.col("lent") == 0)
    )
    near_next = estimate_similarity(
        F.col("fingerprint"), F.col("next_fingerprint")
    ).alias("near_next")
    return paired_df.select("doc_id", "text", "fingerprint", "next_text", near_next)


def _sample_block_boundaries(keys_df: DataFrame) -> list[int]:
    """Return sorted block lower bounds: the minimum sort key plus a few hash-sampled keys per shuffle partition."""
    row_count, min_key = keys_df.agg(F.count("*"), F.min("place")).first()
    n_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(keys_df.sparkSession)
    sample_df = (
        keys_df.filter(
            F.pmod(F.xxhash64("place"), F.lit(row_count // n_blocks + 1)) == 0
        )
        .distinct()
        .limit(2 * n_blocks)
    )
    return sorted({min_key or 0, *(row.place for row in sample_df.collect())})
