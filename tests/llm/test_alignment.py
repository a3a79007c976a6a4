"""Test token alignment against whole-text tokenization and a pure-Python reference. Edge-case texts are synthetic."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airside.llm import spelling
from airside.llm.alignment import (
    DEFAULT_TOKENIZER_FILES,
    Alignment,
    align_tokens,
    find_shared_boundaries,
)
from airside.llm.corpus import read_documents, resolve_tokenizer_path
from airside.llm.jobs import run_token_alignment
from airside.llm.spelling import WordEncoder, load_tokenizer
from airside.llm.token_links import count_links, score_links
from airside.sources.tables import create_literal_df, export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

EDGE_CASE_TEXTS = [
    "a ▁ b",
    "▁",
    " ",
    "  two  spaces  ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "it's\n\n  x  y 　z",
]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "▁",
    "'s",
    "'",
    "the",
    "ing",
    "42",
    "é",
    "😀",
    "Ё",
    "\0",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = (
        str(resolve_tokenizer_path(name)) for name in DEFAULT_TOKENIZER_FILES
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def spellers() -> tuple:
    return tuple(
        load_tokenizer(resolve_tokenizer_path(name)) for name in DEFAULT_TOKENIZER_FILES
    )


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer = libraries()
    if not text or "▁" in text:
        return []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_sizes = [len(a_tokenizer.id_to_token(id_)) for id_ in a_ids]
    b_sizes = [
        (
            1
            if b_tokenizer.is_byte(id_)
            else len(b_tokenizer.id_to_piece(id_).replace("▁", " ").encode())
        )
        for id_ in b_ids
    ]
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(sizes, initial=0))}
        for sizes in (a_sizes, b_sizes)
    )
    shared_spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in shared_spans
    ]


def written(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def expected_rows(rows: list[tuple]) -> list[dict]:
    groups_per_doc = [get_alignment_groups(row[1]) for row in rows]
    links_per_doc = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in groups_per_doc
    ]
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freqs = Counter()
    for (a_id, _), count in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], count)
    return [
        {
            "doc_id": row[0],
            "n_a": sum(len(a_ids) for a_ids, _ in groups),
            "n_b": sum(len(b_ids) for _, b_ids in groups),
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            "count_sum": sum(count * doc_freqs[pair] for pair, count in links.items()),
            "groups_sha256": (
                hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
            ),
        }
        for row, groups, links in zip(rows, groups_per_doc, links_per_doc, strict=True)
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.sets(st.integers(1, 79)),
    st.sets(st.integers(1, 79)),
    st.lists(st.integers(0, 80), max_size=3),
)
def test_finds_all_shared_boundaries(a_boundaries, b_boundaries, text_boundaries):
    known_boundaries = sorted([0, *text_boundaries, 80])
    a_ends, b_ends = (
        np.array(sorted(boundaries.union(known_boundaries)))
        for boundaries in (a_boundaries, b_boundaries)
    )
    a_indices, b_indices = find_shared_boundaries(
        a_ends, b_ends, np.searchsorted(a_ends, known_boundaries)
    )
    assert (
        a_ends[a_indices].tolist()
        == b_ends[b_indices].tolist()
        == sorted((a_boundaries & b_boundaries).union(known_boundaries))
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spelling, "REMEMBERED_BYTES", 30)
        encoder = WordEncoder(spellers())
        for batch in (texts[::2], texts):
            alignment = Alignment.of(*spellers(), *encoder.encode(pa.array(batch)))
            assert alignment.groups.to_pylist() == [
                written(get_alignment_groups(text)) for text in batch
            ]


def test_counts_links_in_large_group_without_expanding_pairs():
    a_ids, b_ids = [7] + [3] * 200_000, [5] * 300_000
    arrays = (
        pa.array([values], pa.list_(pa.int32()))
        for values in (a_ids, b_ids, [len(a_ids)], [len(b_ids)])
    )
    (links,) = Alignment(*arrays).links.to_pylist()
    assert [tuple(link.values()) for link in links] == [
        (3, 5, 6 * 10**10),
        (7, 5, 300_000),
    ]


def test_job_matches_reference_implementation(spark, corpus_dir, tmp_path):
    rows = [
        *make_edge_case_rows(3_000),
        *collect_tuples(read_documents(spark, corpus_dir))[:150],
    ]
    rows += [
        (-index, text, None, None, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    export_table(documents(spark, rows).repartition(3), str(tmp_path), "documents")
    assert_same_rows(
        collect_dicts(run_token_alignment(spark, str(tmp_path))), expected_rows(rows)
    )


def test_aligns_edge_case_rows_and_preserves_columns(odd_docs):
    rows = collect_dicts(align_tokens(odd_docs, *spellers()))
    assert_colliding_columns_preserved(rows)
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        for side, token_groups in zip(
            "ab",
            [*zip(*get_alignment_groups(row["text"]), strict=True)] or [(), ()],
            strict=True,
        ):
            assert row[f"{side}_sizes"] == [len(ids) for ids in token_groups]
            assert row[f"{side}_ids"] == [id_ for ids in token_groups for id_ in ids]


@pytest.mark.parametrize("common_pairs", [0, 2, 100])
def test_scores_include_ties_and_are_independent_of_broadcast_size(spark, common_pairs):
    schema = "doc_id long, links array<struct<a_id: int, b_id: int, times: long>>"
    tied_row = (1, [(1, 10, 3), (1, 11, 1)])
    other_row = (2, [(1, 12, 5), (2, 10, 1)])
    corpus = with_colliding_columns(
        create_literal_df(
            spark, schema, [tied_row, tied_row, other_row, (3, []), (None, None)]
        )
    )
    scored = collect_dicts(score_links(corpus, common_pairs=common_pairs))
    assert_colliding_columns_preserved(scored)
    actual = Counter(
        (row["doc_id"], row["n_links"], row["n_best"], row["count_sum"])
        for row in scored
    )
    assert actual == {
        (1, 4, 4, 8): 2,
        (2, 6, 1, 6): 1,
        (3, 0, 0, 0): 1,
        (None, 0, 0, 0): 1,
    }

    unseen_docs = create_literal_df(spark, schema, [(9, [(1, 10, 2), (8, 8, 7)])])
    assert collect_tuples(
        score_links(unseen_docs, count_links(corpus), common_pairs)
    ) == [(9, 9, 2, 4)]


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    export_table(no_docs, str(tmp_path), "documents")
    assert collect_dicts(run_token_alignment(spark, str(tmp_path))) == []


def test_rejects_tokenizer_that_drops_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
