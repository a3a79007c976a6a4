"""Test multiset hash fingerprints against a reference implementation and check their algebraic properties."""

import hashlib

import pytest
from pyspark.sql import functions as F

from airside.llm.jobs import run_fingerprints
from airside.llm.multiset_hash import (
    remove_from_fingerprint,
    add_to_fingerprint,
    estimate_similarity,
    multiset_hash,
    with_fingerprints,
)
from airside.sources.tables import create_literal_df, export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    make_documents,
)
from tests.support.tables import collect_dicts, collect_tuples


def reference_multiset_hash(text: str | None) -> list[int]:
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [sum(2 * digest[lane] - 255 for digest in digests) for lane in range(64)]


def test_edge_case_fingerprints_match_reference(odd_docs, no_docs):
    fingerprinted_df = with_fingerprints(odd_docs)
    assert_no_python_udfs(fingerprinted_df)
    rows = collect_dicts(fingerprinted_df)
    assert_colliding_columns_preserved(rows, "fingerprint")
    assert [row["fingerprint"] for row in rows] == [
        reference_multiset_hash(row["text"]) for row in rows
    ]
    assert collect_dicts(with_fingerprints(no_docs)) == []


def test_fingerprint_ignores_order_but_counts_duplicates(spark, tmp_path):
    export_table(
        make_documents(spark, "a\nb\nc", "c\n\nb\na\n", "a\nb\nc\nc", "a\nb c"),
        str(tmp_path),
        "documents",
    )
    fingerprints = dict(collect_tuples(run_fingerprints(spark, str(tmp_path))))
    assert (
        fingerprints[0]
        == fingerprints[1]
        == "".join(f"{lane % 2**32:08x}" for lane in reference_multiset_hash("a\nb\nc"))
    )
    assert len(set(fingerprints.values())) == 3


def test_incremental_update_matches_full_rehash(spark):
    updated = add_to_fingerprint(
        remove_from_fingerprint(F.col("fingerprint"), F.lit(["b", "c"])),
        F.lit(["d", "a"]),
    )
    assert collect_tuples(
        with_fingerprints(make_documents(spark, "a\nb\nb\nc")).select(updated)
    ) == [(reference_multiset_hash("a\na\nb\nd"),)]


def test_add_then_remove_round_trips_on_overflow(spark):
    boundary_values = [2**31 - 1, -(2**31)] * 32
    round_trip = remove_from_fingerprint(
        add_to_fingerprint(F.lit(boundary_values), F.lit(["a"])), F.lit(["a"])
    )
    assert collect_tuples(spark.range(1).select(round_trip)) == [(boundary_values,)]


def test_similarity_approximates_paragraph_jaccard_index(spark):
    lines = [f"paragraph {n}" for n in range(80)]
    pairs = [(lines[:40], lines[shift : shift + 40]) for shift in (0, 4, 20, 40)] + [
        ([], []),
        ([], lines),
    ]
    pairs_df = create_literal_df(
        spark, "left array<string>, right array<string>", pairs
    )
    hashed_df = pairs_df.select(
        *(multiset_hash(F.col(side)).alias(side) for side in pairs_df.columns)
    )
    similarities = [
        value
        for (value,) in collect_tuples(
            hashed_df.select(estimate_similarity(F.col("left"), F.col("right")))
        )
    ]
    assert similarities[1:4] == pytest.approx([36 / 44, 20 / 60, 0], abs=0.15)
    assert (similarities[0], *similarities[4:]) == (1.0, 1.0, 0.0)
