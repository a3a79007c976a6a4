"""Test SimHash fingerprints, vantage-point tree search and deduplication against brute-force references."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from airside.llm.corpus import read_documents
from airside.llm.jobs import run_near_duplicates
from airside.llm.simhash import drop_near_duplicates, group_near_duplicates
from airside.llm.vantage import link_fingerprints
from airside.sources.tables import create_literal_df, export_table
from tests.llm.samples import (
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def brute_force_groups(values: set[int], radius: int) -> dict[int, frozenset]:
    pairs = combinations(values, 2)
    return find_connected_components(
        values,
        (
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= radius
        ),
    )


def make_chained_and_clustered_hashes() -> set[int]:
    rng, values = random.Random(0), set()

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(250):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.add(value := flip_random_bits(value, rng.choice([1, 3, 4, 4, 5])))
    return {
        to_signed_int64(value)
        for value in values
        | {flip_random_bits(0, rng.randint(0, 4)) for _ in range(300)}
    }


@pytest.mark.parametrize(
    ("radius", "shard_size", "tree_size"),
    [(4, 10**6, 10**6), (4, 120, 10**6), (4, 200, 300), (9, 10**6, 2)],
    ids=[
        "one shard",
        "many shards",
        "forest with a crowded tree",
        "forest of block pairs",
    ],
)
def test_connected_components_match_brute_force(spark, radius, shard_size, tree_size):
    values = make_chained_and_clustered_hashes()
    fingerprints_df = create_literal_df(
        spark, "fingerprint long", [[value] for value in values]
    )
    edges = collect_tuples(
        link_fingerprints(fingerprints_df, radius, shard_size, tree_size)
    )
    assert find_connected_components(values, edges) == brute_force_groups(
        values, radius
    )


def test_near_duplicates_use_min_doc_id_as_component_id(spark, tmp_path):
    original = generate_text(0, 3000)
    corpus = [
        generate_text(1, 3000),
        original + " one more",
        original.upper().replace("Ø", "ø"),
        original,
        "two words",
    ]
    export_table(make_documents(spark, *corpus), str(tmp_path), "documents")
    actual = sorted(collect_tuples(run_near_duplicates(spark, str(tmp_path))))
    assert actual == [
        (n, f"{reference_simhash(corpus[n]):016x}", component_id)
        for n, component_id in enumerate([0, 1, 1, 1, 4])
    ]


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    rows = [
        (row[0], to_signed_int64(reference_simhash(row[1])))
        for row in make_edge_case_rows()
    ]
    groups = brute_force_groups({value for _, value in rows}, 4)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        {"doc_id": doc_id, "fingerprint": value, "component_id": get_min_doc_id(value)}
        for doc_id, value in rows
    ]
    assert_same_rows(collect_dicts(group_near_duplicates(odd_docs)), expected)

    deduplicated = collect_dicts(drop_near_duplicates(odd_docs))
    assert_colliding_columns_preserved(deduplicated)
    expected_ids = [
        {"doc_id": get_min_doc_id(min(group))} for group in set(groups.values())
    ]
    assert_same_rows([{"doc_id": row["doc_id"]} for row in deduplicated], expected_ids)


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "one text", f"lang {n}", None, None) for n in range(5)]
    forward_result, reverse_result = (
        collect_tuples(drop_near_duplicates(documents(spark, rows[::step]).coalesce(1)))
        for step in (1, -1)
    )
    assert forward_result == reverse_result
    assert len(forward_result) == 1


def test_deduplication_shuffles_text_once(spark, corpus_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(read_documents(session, corpus_dir)).explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:row|first|text)#", capsys.readouterr().out
            )
        )
        == 1
    )


def test_empty_input_returns_no_groups(no_docs):
    assert collect_dicts(group_near_duplicates(no_docs)) == []
