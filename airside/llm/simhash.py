"""Near-duplicate detection with SimHash: texts are grouped by the Hamming distance between their fingerprints.

Exact duplicates share a fingerprint and are deduplicated before the neighbour search, so any number of
copies adds only one entry. The search is implemented in ``vantage``.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airside.llm.batches import to_utf8_bytes, map_texts
from airside.llm.columns import hash_struct, pack_columns, make_struct, unpack_columns
from airside.llm.vantage import link_fingerprints
from airside.operators.crowds import salted_left_join
from airside.operators.graphs import connected_components
from airside.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BLOCK = 2**15


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint``, in which a bit is set if it is set in over half of the text's word shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text that is null or has no words gets the fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _simhash(text, shingle_words) for text in to_utf8_bytes(texts)
            ]
        }

    return map_texts(docs, hash_batch, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Texts with no words are linked like any others. Duplicate rows are preserved, and empty input produces empty output.

    Returns:
        One row per input row, with ``doc_id``, ``fingerprint`` and ``component_id``. ``component_id`` is
        the smallest ``doc_id`` in the group, and is null only if every id in the group is null.
    """
    fingerprints_df = materialize(
        with_simhash(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    clusters_df = materialize(
        _cluster_fingerprints(
            fingerprints_df.withColumnRenamed("doc_id", "rank"), max_distance
        )
    )
    component_ids_df = clusters_df.groupBy("component").agg(
        F.min("rank").alias("component_id")
    )
    labels_df = salted_left_join(
        clusters_df, component_ids_df, "component", spread_by="fingerprint"
    )
    labelled_df = salted_left_join(
        fingerprints_df, labels_df, "fingerprint", spread_by="doc_id"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest ``doc_id``.

    Null ids sort last, ties are broken by a hash of all columns, and identical rows are deduplicated.
    Null and empty texts are duplicates of each other. Empty input produces empty output, and all columns are preserved.
    """
    rank = make_struct(
        no_id=F.isnull("doc_id"),
        doc_id=F.col("doc_id"),
        digest=hash_struct(F.struct("*")),
    )
    fingerprints_df = with_simhash(
        docs.select(rank.alias("rank"), "text"), shingle_words
    )
    canonical_keys_df = (
        _cluster_fingerprints(fingerprints_df, max_distance)
        .groupBy("component")
        .agg(F.min("rank").cast("string").alias("key"))
    )
    # Joining on the struct would reshuffle the texts; a string key lets the deduplication and join share one shuffle.
    return unpack_columns(
        pack_columns(docs, key=rank.cast("string"))
        .dropDuplicates(["key"])
        .join(canonical_keys_df, "key")
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``rank`` and its connected ``component`` label."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_HASH_SEED),
    )
    bit_votes = np.zeros(64, np.int64)
    for block in batched(hashes, _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(
            np.array(block, "<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(block)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )
