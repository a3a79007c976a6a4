"""Test that each pipeline stage's output propagates to the next stage. The credential used here is fake."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from airside.llm.corpus import DOCUMENT_COLUMNS, resolve_tokenizer_path
from airside.llm.pieces import DEFAULT_MODEL_FILE
from airside.sources.tables import export_table
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents,
    split_words,
)
from tests.support.tables import collect_dicts, collect_tuples


def test_pipeline_cleans_mixes_and_encodes_corpus(spark, tmp_path):
    clean_texts = {
        n: generate_text(n, 60, "south" if n % 2 else "north") for n in range(20)
    }
    rows = [
        (n, text, "south" if n % 2 else "north", "web", len(text))
        for n, text in clean_texts.items()
    ]
    unlabelled_texts = {
        20: "12345 67890",
        21: None,
        22: clean_texts[3] + "\n",
        23: f"{generate_text(23, 60)} password=made.up-value",
    }
    rows += [(n, text, None, "web", 0) for n, text in unlabelled_texts.items()]
    export_table(documents(spark, rows), str(tmp_path), "documents")

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(DEFAULT_MODEL_FILE))
    )
    result = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    decoded = [tokenizer.decode(row["piece_ids"]) for row in result]
    expected = clean_texts | {23: f"{generate_text(23, 60)} [REDACTED]"}
    assert {row["doc_id"] for row in result} == set(expected)
    assert set(expected.values()) <= set(decoded)
    assert [row["n_chars"] for row in result] == list(map(len, decoded))
    assert sum(len(split_words(text)) for text in decoded) == round(1.5 * (21 * 60 + 1))
    assert max(Counter(row["doc_id"] for row in result).values()) == 2
    assert {row["lang"] for row in result if row["doc_id"] == 23} == {"north"}


def test_each_stage_handles_edge_case_rows(spark, odd_docs):
    *document_outputs, encoded = (
        collect_dicts(stage(spark, odd_docs, "")) for _, stage in corpus_pipeline.STAGES
    )
    assert all(list(rows[0]) == list(DOCUMENT_COLUMNS) for rows in document_outputs)
    identified, deduplicated, redacted, mixed = document_outputs
    assert (len(identified), len(deduplicated)) == (10, 10)
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(DEFAULT_MODEL_FILE))
    )
    expected_redacted = Counter(
        (*row[:4], None if row[1] is None else len(row[1]))
        for row in make_edge_case_rows()
    )
    assert Counter(tuple(row.values()) for row in redacted) == expected_redacted
    expected_pieces = Counter(
        (row[0], *tokenizer.encode(row[1] or "")) for row in make_edge_case_rows()
    )
    assert (
        Counter((row["doc_id"], *row["piece_ids"]) for row in encoded)
        == expected_pieces
    )
    assert all(split_words(row["text"]) for row in mixed)


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    unlabelled_df = make_documents(
        spark, generate_text(0, 30), None, "12345", generate_text(1, 30, "south")
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "")
    assert sorted(collect_tuples(filtered_df, "doc_id", "lang")) == [
        (0, "und"),
        (3, "und"),
    ]


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    export_table(no_docs, str(tmp_path), "documents")
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
