"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from n-gram counts.

Each byte is encoded as eight bits. Each bit has one node per context depth, identified by the byte's
earlier bits and the 0, 1, 2, ... preceding bytes. A node's Krichevsky-Trofimov (KT) estimate ``Pe``
depends only on its counts of zeros and ones, and its weighted probability is

    Pw = (Pe + the product of its children's Pw) / 2,     or just Pe at the maximum depth.

The tree is therefore fully determined by the byte n-gram counts, regardless of input order. It is
frozen after training: a node gives its own estimate the posterior weight ``Pe / (2 Pw)`` and its
child's prediction the remainder, so every n-gram has a fixed code length.

An n-gram is packed into a long, with the target byte lowest and older context in the higher bytes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import to_utf8_bytes, byte_lengths
from airside.llm.units import UnitModel, UnitSplitter
from airside.operators.hot_keys import shuffle_partitions
from airside.sources.scratch import materialize

DEFAULT_DEPTH = 4
MAX_DEPTH = 6

# Never occurs in valid UTF-8. Pads the context before a text and is encoded once as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"

_BIT_POSITIONS = range(8)
_NGRAMS_PER_GROUP = 2**16
_GROUPS_PER_PARTITION = 4


def make_byte_ngram_splitter(depth: int = DEFAULT_DEPTH) -> UnitSplitter:
    """Create a splitter that emits byte n-grams with ``depth`` bytes of context."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be between 0 and {MAX_DEPTH}")
    return UnitSplitter(lambda texts: _extract_ngrams(texts, depth), "long")


def fit_context_tree(counts: DataFrame, depth: int = DEFAULT_DEPTH) -> UnitModel:
    """Fit the tree and compute the log probability of every n-gram, including those unseen in training.

    Args:
        counts: The output of ``count_units`` for ``make_byte_ngram_splitter(depth)``.
    """
    num_groups = max(
        counts.count() // _NGRAMS_PER_GROUP,
        _GROUPS_PER_PARTITION * shuffle_partitions(counts.sparkSession),
    )
    log10_p = sum(F.log10(f"mixed_{bit}") for bit in _BIT_POSITIONS).alias("log10_p")
    log_probs_df = _mix_depths(counts, depth, num_groups).select(
        "unit", "occurrences", "count", log10_p
    )
    return UnitModel(make_byte_ngram_splitter(depth), materialize(log_probs_df))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one ASCII-lowercased n-gram per byte and end-of-text marker, and each n-gram's text index."""
    padded = b"".join(
        BOUNDARY_BYTE * depth + text + BOUNDARY_BYTE for text in to_utf8_bytes(texts)
    ).lower()
    sliding_windows = np.ndarray(len(padded), ">i8", bytes(7) + padded, strides=(1,))
    ngrams_per_text = byte_lengths(texts) + 1
    is_target = np.ones(len(padded), bool)
    is_target[
        (np.cumsum(ngrams_per_text + depth) - ngrams_per_text - depth)[:, None]
        + np.arange(depth)
    ] = False
    return pa.array((sliding_windows & _context_mask(depth))[is_target]), np.repeat(
        np.arange(len(texts)), ngrams_per_text
    )


def _context_mask(depth: int) -> int:
    """Return the bitmask that selects an n-gram's target byte and ``depth`` bytes of context."""
    return 256 ** (depth + 1) - 1


def _mix_depths(ngrams_df: DataFrame, depth: int, num_groups: int) -> DataFrame:
    """Compute the mixture weights from ``depth`` up to the root, two levels at a time.

    N-grams that share the shorter of the two contexts form complete subtrees, and each such context
    has at most 65,536 n-grams. This bounds the work per task regardless of corpus size or context skew.

    Returns:
        The n-grams with ``mixed_<bit>`` and ``passed_<bit>`` columns. A bit's probability is
        ``mixed + passed * p``, where ``p`` is the prediction of the levels deeper than ``depth``.
    """
    depths = range(depth, max(depth - 2, -1), -1)
    context = F.shiftright(F.col("unit").bitwiseAND(_context_mask(depths[-1])), 8)
    weight_fields = [
        f"{name}_{bit} double"
        for bit in _BIT_POSITIONS
        for name in ("mixed", "passed", "evidence")
    ]

    def compute_weights(group: pa.Table) -> pa.Table:
        return _compute_subtree_weights(group, depths)

    grouped = ngrams_df.withColumn(
        "group", F.pmod(F.xxhash64(context), F.lit(num_groups))
    ).groupBy("group")
    weights_df = materialize(
        grouped.applyInArrow(
            compute_weights,
            ", ".join(["unit long, occurrences long, count long", *weight_fields]),
        )
    )
    if depths[-1] == 0:
        return weights_df

    weights_df = weights_df.withColumn(
        "shorter", F.col("unit").bitwiseAND(_context_mask(depth - 2))
    )
    sums = [
        F.sum(name).alias(name)
        for name in (
            "occurrences",
            "count",
            *(f"evidence_{bit}" for bit in _BIT_POSITIONS),
        )
    ]
    parent_df = _mix_depths(
        weights_df.groupBy(F.col("shorter").alias("unit")).agg(*sums),
        depth - 2,
        num_groups,
    )
    joined_df = weights_df.join(
        parent_df.select(F.col("unit").alias("shorter"), F.struct("*").alias("above")),
        "shorter",
    )
    combined_cols = {}
    for bit in _BIT_POSITIONS:
        mixed_col = f"mixed_{bit}"
        passed_col = f"passed_{bit}"
        combined_cols[mixed_col] = F.col(f"above.{mixed_col}") + F.col(
            f"above.{passed_col}"
        ) * F.col(mixed_col)
        combined_cols[passed_col] = F.col(f"above.{passed_col}") * F.col(passed_col)
    return joined_df.withColumns(combined_cols).select(
        "unit", "occurrences", "count", *combined_cols
    )


def _compute_subtree_weights(ngrams: pa.Table, depths: range) -> pa.Table:
    """Apply the context-tree weighting recursion to the given depths, deepest first.

    A node's log ``Pw`` is divided evenly among its n-grams as ``evidence``, so the product over a
    node's children reduces to a sum over its n-grams. Leaf nodes have no incoming evidence.
    """
    units = ngrams["unit"].to_numpy()
    counts = ngrams["count"].to_numpy().astype(float)
    output_cols = {name: ngrams[name] for name in ("unit", "occurrences", "count")}
    for bit in _BIT_POSITIONS:
        is_one = (units >> (7 - bit)) & 1
        evidence = (
            ngrams[f"evidence_{bit}"].to_numpy()
            if f"evidence_{bit}" in ngrams.column_names
            else None
        )
        mixed = np.zeros(len(units))
        passed = np.ones(len(units))
        for depth in depths:
            _, node_ids, node_sizes = np.unique(
                (units & _context_mask(depth)) >> (8 - bit),
                return_inverse=True,
                return_counts=True,
            )
            totals = np.bincount(node_ids, counts)
            ones = np.bincount(node_ids, counts * is_one)
            log_pe = (
                _log_gamma(ones + 0.5)
                + _log_gamma(totals - ones + 0.5)
                - _log_gamma(totals + 1)
                - math.log(math.pi)
            )
            if evidence is None:
                log_pw, posterior = log_pe, 1.0
            else:
                log_sum = np.logaddexp(log_pe, np.bincount(node_ids, evidence))
                log_pw = log_sum - math.log(2)
                posterior = np.exp(log_pe - log_sum)[node_ids]
            kt_estimate = (
                np.where(is_one, ones[node_ids], (totals - ones)[node_ids]) + 0.5
            ) / (totals[node_ids] + 1)
            mixed = posterior * kt_estimate + (1 - posterior) * mixed
            passed = (1 - posterior) * passed
            evidence = (log_pw / node_sizes)[node_ids]
        output_cols |= {
            f"mixed_{bit}": mixed,
            f"passed_{bit}": passed,
            f"evidence_{bit}": evidence,
        }
    return pa.table(output_cols)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[
        inverse_indices
    ]
