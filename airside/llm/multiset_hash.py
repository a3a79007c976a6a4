"""Homomorphic fingerprints: a text's fingerprint is the sum of its paragraphs' hash vectors, modulo 2**32.

The sum depends on how often each paragraph occurs but not on their order, so inserting or deleting a
paragraph just adds or subtracts its vector. Vector entries are small and zero-centred, so the sums are
also random projections, whose angle estimates the paragraph overlap between two texts. Accidental collisions
are negligible, but the small entries mean the hash is not resistant to deliberate collision attacks.

All functions use native column expressions. A fingerprint is an array of ``NUM_LANES`` integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.columns import (
    bind_once,
    make_struct,
    text_or_empty,
    with_struct_fields,
)

# One lane for each byte of a SHA-512 digest.
NUM_LANES = 64

_MODULUS = 2**32
_HEX_DIGITS = 8
_BYTES_PER_CHUNK = 4


def split_paragraphs(text: Column) -> Column:
    """Split the text on newlines and drop empty strings."""
    return F.array_remove(F.split(text, "\n"), "")


def multiset_hash(items: Column) -> Column:
    """Compute the fingerprint of an array of strings. An empty array hashes to all zeros."""

    def sum_chunk_lanes(digests: Column, chunk_index: Column) -> Column:
        def parse_chunk(digest: Column) -> Column:
            return F.conv(
                F.substring(digest, chunk_index * _HEX_DIGITS + 1, _HEX_DIGITS), 16, 10
            ).cast("long")

        return bind_once(F.transform(digests, parse_chunk), _byte_sums)

    chunk_indices = F.sequence(F.lit(0), F.lit(NUM_LANES // _BYTES_PER_CHUNK - 1))
    item_digests = F.transform(items, lambda item: F.sha2(item, 512))
    return bind_once(
        item_digests,
        lambda digests: F.flatten(
            F.transform(chunk_indices, lambda i: sum_chunk_lanes(digests, i))
        ),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, computed from the full text regardless of its length.

    Null and empty texts hash to all zeros. Identical texts, including duplicate rows, get the same fingerprint.
    Empty input produces empty output, and an existing ``fingerprint`` column is overwritten.
    """
    return with_struct_fields(
        docs, make_struct(fingerprint=multiset_hash(split_paragraphs(text_or_empty())))
    )


def add_to_fingerprint(fingerprint: Column, items: Column) -> Column:
    """Incrementally add paragraphs to a fingerprint, without rehashing the rest of the text."""
    return F.zip_with(
        fingerprint,
        multiset_hash(items),
        lambda lane, delta: _signed_mod(lane.cast("long") + delta),
    )


def remove_from_fingerprint(fingerprint: Column, items: Column) -> Column:
    """Incrementally remove paragraphs from a fingerprint. The paragraphs must be present in the text."""
    return F.zip_with(
        fingerprint,
        multiset_hash(items),
        lambda lane, delta: _signed_mod(lane.cast("long") - delta),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs, to within about 0.1.

    Returns the Tanimoto coefficient of the fingerprints, clamped to [0, 1]. Equal fingerprints score 1.
    """

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    tanimoto = bind_once(
        dot(left, right),
        lambda overlap: overlap / (dot(left, left) + dot(right, right) - overlap),
    )
    return F.when(left == right, 1.0).when(
        left != right, F.least(F.greatest(tanimoto, F.lit(0.0)), F.lit(1.0))
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format the fingerprint as a lowercase hex string, with eight digits per lane."""
    hex_lanes = F.transform(
        fingerprint,
        lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), _HEX_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _byte_sums(numbers: Column) -> Column:
    """Sum the numbers per byte position, most significant first, centring each byte b as 2b - 255."""

    def sum_lane(shift: int) -> Column:
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            numbers, zero, lambda acc, x: acc + F.shiftright(x, shift).bitwiseAND(255)
        )
        return _signed_mod(2 * total - 255 * F.size(numbers).cast("long"))

    return F.array(
        *(sum_lane(8 * byte_index) for byte_index in reversed(range(_BYTES_PER_CHUNK)))
    )


def _signed_mod(value: Column) -> Column:
    """Reduce the value modulo 2**32 into the signed 32-bit range."""
    return (F.pmod(value + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")
