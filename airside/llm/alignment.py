"""Alignment of two tokenizations of each text, for transferring labels or teacher outputs between vocabularies.

A *boundary* is a byte offset at which a token ends. The boundaries shared by both tokenizations split them into
*groups*: token spans on each side that decode to the same bytes. Groups are found by divide and conquer.
Each segment of text is searched for a shared boundary by probing the first tokenization's boundaries from the
middle outward and binary searching the second's for each. The segment is split at the first match, and both
halves are searched in the same way. A segment with no match is a group. Each step is vectorized across the
segments of many texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airside.llm.batches import slice_by_size, map_texts, release_memory
from airside.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    join_byte_lists,
    parent_indices,
    concat_ranges,
)
from airside.llm.spelling import SerializedTokenizer, WordEncoder

DEFAULT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Available output columns and their types; see ``Alignment``.
ALIGNMENT_COLUMNS = {
    **dict.fromkeys(("a_ids", "b_ids", "a_sizes", "b_sizes"), "array<int>"),
    **dict.fromkeys(("n_a", "n_b", "n_groups"), "long"),
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: long>>",
}

_ID_BITS = 22
_ID_MASK = 2**_ID_BITS - 1
_SLICE_BYTES = 2**20
_TOKENS_PER_BLOCK = 2**16
# Separators for serialized groups: between ids on one side, between the two sides, and between groups.
_SEPARATORS = (",", "|", ";")


@dataclass(frozen=True)
class Alignment:
    """Token ids from both tokenizers for a batch of texts, with each group's token count per side, in order."""

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    a_sizes: pa.ListArray
    b_sizes: pa.ListArray

    @classmethod
    def of(
        cls,
        tokenizer_a: SerializedTokenizer,
        tokenizer_b: SerializedTokenizer,
        a_ids: pa.ListArray,
        b_ids: pa.ListArray,
    ) -> "Alignment":
        """Align each text's two token id sequences, which must decode to the same bytes."""
        (a_tokens, n_a), (b_tokens, _) = from_list_array(a_ids), from_list_array(b_ids)
        a_bounds, b_bounds = find_shared_boundaries(
            tokenizer_a.ends(a_tokens),
            tokenizer_b.ends(b_tokens),
            sizes_to_offsets(n_a),
        )
        n_groups = np.diff(np.searchsorted(a_bounds, sizes_to_offsets(n_a)))
        return cls(
            a_ids,
            b_ids,
            *(
                to_list_array(np.diff(bounds).astype(np.int32), n_groups)
                for bounds in (a_bounds, b_bounds)
            ),
        )

    @property
    def n_a(self) -> pa.Array:
        """Token count per text for the first tokenizer."""
        return self.a_ids.value_lengths()

    @property
    def n_b(self) -> pa.Array:
        """Token count per text for the second tokenizer."""
        return self.b_ids.value_lengths()

    @property
    def n_groups(self) -> pa.Array:
        """Group count per text."""
        return self.a_sizes.value_lengths()

    @property
    def groups(self) -> pa.StringArray:
        """Each text's groups, serialized with decimal ids as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes = from_list_array(self.a_sizes)[0]
        b_sizes = from_list_array(self.b_sizes)[0]
        (a_ids, n_a), (b_ids, n_b) = from_list_array(self.a_ids), from_list_array(
            self.b_ids
        )
        offsets = sizes_to_offsets(a_sizes + b_sizes)
        string_indices = np.empty(offsets[-1], np.int32)
        b_starts = offsets[:-1] + a_sizes
        string_indices[concat_ranges(offsets[:-1], a_sizes)] = a_ids * len(_SEPARATORS)
        string_indices[concat_ranges(b_starts, b_sizes)] = b_ids * len(_SEPARATORS)
        string_indices[b_starts - 1] += _SEPARATORS.index("|")
        string_indices[offsets[1:] - 1] += _SEPARATORS.index(";")
        id_strings = _build_id_strings(
            int(string_indices.max(initial=0) // len(_SEPARATORS)).bit_length()
        )
        return pc.binary_slice(
            join_byte_lists(id_strings.take(string_indices), n_a + n_b), 0, -1
        ).view(pa.string())

    @property
    def links(self) -> pa.ListArray:
        """Each text's distinct ``(a_id, b_id)`` pairs that co-occur in a group, with their count in ``times``.

        Tokens are counted by id within each group before pairing. The cost of even a very large group,
        such as a long run of one letter, is therefore proportional to its number of distinct id pairs.
        """
        a_ids, a_counts, a_groups = _count_ids_per_group(self.a_ids, self.a_sizes)
        b_ids, b_counts, b_groups = _count_ids_per_group(self.b_ids, self.b_sizes)
        b_per_group = np.bincount(b_groups)
        group_to_text = parent_indices(self.n_groups.to_numpy())
        a_indices = parent_indices(b_per_group[a_groups])
        b_indices = concat_ranges(
            sizes_to_offsets(b_per_group)[a_groups], b_per_group[a_groups]
        )
        keys = ((group_to_text[a_groups] << _ID_BITS | a_ids) << _ID_BITS)[
            a_indices
        ] | b_ids[b_indices]

        # Dictionary encoding preserves first-occurrence order, so each text's keys stay contiguous.
        encoded_keys = pa.array(keys).dictionary_encode()
        keys = encoded_keys.dictionary.to_numpy()
        counts = np.zeros(len(encoded_keys.dictionary), np.int64)
        np.add.at(
            counts,
            encoded_keys.indices.to_numpy(),
            a_counts[a_indices] * b_counts[b_indices],
        )
        fields = {
            "a_id": np.int32(keys >> _ID_BITS & _ID_MASK),
            "b_id": np.int32(keys & _ID_MASK),
            "times": counts,
        }
        links = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_list_array(
            links, np.bincount(keys >> 2 * _ID_BITS, minlength=len(self.a_ids))
        )


def align_tokens(
    docs_df: DataFrame,
    tokenizer_a: SerializedTokenizer,
    tokenizer_b: SerializedTokenizer,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and add its ``Alignment`` columns. No shuffle.

    Null or empty texts have no tokens. Neither do texts that a tokenizer cannot round-trip exactly, such as
    those containing the space marker U+2581. Texts are never truncated, duplicate rows get identical results,
    empty input returns no rows, and output columns replace input columns of the same name.

    Args:
        columns: The ``ALIGNMENT_COLUMNS`` to add. Spark cannot prune columns computed in Python, so omit unused ones.
    """
    broadcast_tokenizers = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer_a, tokenizer_b)
    )

    def align_batch(texts: pa.Array) -> dict:
        encoder = _get_cached_encoder(broadcast_tokenizers.value)
        a_ids, b_ids = encoder.encode(texts)
        release_memory()
        block_slices = slice_by_size(from_list_array(a_ids)[1] + 1, _TOKENS_PER_BLOCK)
        alignments = [
            Alignment.of(*encoder.spellers, a_ids[block], b_ids[block])
            for block in block_slices
        ]
        return {
            name: pa.concat_arrays(
                [getattr(alignment, name) for alignment in alignments]
            )
            for name in columns
        }

    return map_texts(
        docs_df,
        align_batch,
        ", ".join(f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns),
        _SLICE_BYTES,
    )


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each of two sorted offset arrays, of the offsets they have in common.

    Args:
        text_bounds: Indices in ``a_ends`` of the text boundaries, including the first and last. Known to be shared.
    """
    b_matches = np.full(len(a_ends), -1)
    b_matches[text_bounds] = np.searchsorted(b_ends, a_ends[text_bounds])
    # A segment covers the interior boundaries in ``[low, high)``; the ``n_probed`` nearest its middle are already checked.
    low = text_bounds[:-1] + 1
    high = text_bounds[1:]
    n_probed = np.zeros_like(text_bounds[1:])
    while len(active := np.flatnonzero(n_probed < high - low)):
        low = low[active]
        high = high[active]
        n_probed = n_probed[active]
        window_start = (low + high - 1 - n_probed) // 2
        probe = window_start + n_probed * ((low + high + n_probed) % 2)
        b_index = np.searchsorted(b_ends, a_ends[probe])
        is_shared = b_ends[b_index] == a_ends[probe]
        b_matches[probe] = np.where(is_shared, b_index, -1)
        # Interleave each segment with its upper half, which is empty unless the segment was split.
        lower = (
            low,
            np.where(is_shared, window_start, high),
            np.where(is_shared, 0, n_probed + 1),
        )
        upper = (
            np.where(is_shared, window_start + n_probed + 1, high),
            high,
            np.zeros_like(n_probed),
        )
        low, high, n_probed = (
            np.column_stack(halves).ravel() for halves in zip(lower, upper, strict=True)
        )
    a_indices = np.flatnonzero(b_matches >= 0)
    return a_indices, b_matches[a_indices]


@lru_cache(maxsize=1)
def _get_cached_encoder(
    spellers: tuple[SerializedTokenizer, SerializedTokenizer],
) -> WordEncoder:
    """Return one encoder per worker, so the tokenizers are loaded once and the word cache is reused across tasks."""
    return WordEncoder(spellers)


def _count_ids_per_group(
    ids: pa.ListArray, group_sizes: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of each group's distinct ids, their counts within the group, and the group index."""
    keys, counts = np.unique(
        parent_indices(from_list_array(group_sizes)[0]) << _ID_BITS
        | from_list_array(ids)[0],
        return_counts=True,
    )
    return keys & _ID_MASK, counts, keys >> _ID_BITS


@lru_cache
def _build_id_strings(id_bits: int) -> pa.BinaryArray:
    return pa.array(
        f"{token_id}{separator}".encode()
        for token_id in range(2**id_bits)
        for separator in _SEPARATORS
    )
