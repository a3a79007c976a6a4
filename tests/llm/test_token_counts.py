"""Test token counts against reference tokenizers, and incremental ledger totals against a full recount."""

from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

from airside.llm.corpus import resolve_tokenizer_path
from airside.llm.jobs import run_token_totals
from airside.llm.token_counts import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    BytePairTokenizer,
    TokenLedger,
    count_tokens,
)
from airside.sources.tables import create_literal_df, export_table
from airside.sources.warehouse import Warehouse
from tests.llm.samples import assert_colliding_columns_preserved
from tests.support.tables import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.from_file(resolve_tokenizer_path(DEFAULT_RANK_FILE))


def counts(spark, *rows):
    return create_literal_df(
        spark,
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
        rows,
    )


def test_edge_case_counts_match_reference_tokenizer(
    spark, odd_docs, tokenizer, tmp_path
):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    rows = collect_dicts(count_tokens(odd_docs, tokenizer))
    assert_colliding_columns_preserved(rows)
    assert [row["n_tokens"] for row in rows] == [
        len(reference.encode(row["text"] or "")) for row in rows
    ]

    n_documents, n_tokens = Counter(), Counter()
    for row in rows:
        n_documents[row["source"], row["lang"]] += 1
        n_tokens[row["source"], row["lang"]] += row["n_tokens"]
    export_table(odd_docs, str(tmp_path), "documents")
    expected = {
        (*group, tokenizer.version, n_documents[group], n_tokens[group])
        for group in n_documents
    }
    assert set(collect_tuples(run_token_totals(spark, str(tmp_path)))) == expected


def test_counts_very_long_whitespace_run():
    assert (
        BytePairTokenizer.from_file(resolve_tokenizer_path(DEFAULT_RANK_FILE)).count(
            " " * 1_100_000 + "x"
        )
        == 1_100_000
    )


def test_long_text_counts_match_tiktoken(tokenizer):
    reference = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    # Regex engines disagree on whether these rare code points are letters.
    corpus = ["a\u0558's b\u088f'll " * repeats for repeats in (5, 50_000)]
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["\u180e", "\u200b"]
    whitespace_run = "\n\n \xa0" * 5_000
    corpus += [
        f"'{char}{whitespace_run}{char}{suffix}"
        for char in whitespace_chars
        for suffix in ("", "'s", "the")
    ]
    assert [tokenizer.count(text) for text in corpus] == [
        len(reference.encode_ordinary(text)) for text in corpus
    ]


def test_ledger_applies_upserts_and_deletes_exactly_once(spark, output_dir):
    ledger = TokenLedger(spark, output_dir)
    initial_df = counts(
        spark,
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 8),
        (2, "web", "en", "v1", 5),
    )
    assert ledger.commit(
        "load",
        initial_df.union(
            counts(spark, (3, None, "de", "v1", 7), (3, None, "de", "v2", 6))
        ),
    )

    upserts_df = counts(spark, (1, "books", "en", "v1", 12), (4, "web", "en", "v1", 0))
    assert ledger.commit(
        "changes",
        upserts_df,
        deleted=create_literal_df(spark, "doc_id long", [[3], [3], [99], [None]]),
    )
    assert not ledger.commit("load", initial_df)
    expected = {
        ("books", "en", "v1", 1, 12),
        ("web", "en", "v1", 2, 5),
        ("web", "en", "v2", 1, 8),
    }
    assert set(collect_tuples(ledger.totals())) == expected

    ledger.compact()
    ledger.commit(
        "removal", deleted=create_literal_df(spark, "doc_id long", [[1], [3]])
    )
    assert collect_tuples(ledger.totals()) == [("web", "en", "v1", 2, 5)]


def test_interrupted_commit_has_no_effect_and_can_be_retried(
    spark, output_dir, monkeypatch
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    ledger = TokenLedger(spark, output_dir)
    batch_df = counts(spark, (1, "web", "en", "v1", 10))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "publish", raise_interrupt)
        ledger.commit("load", batch_df)
    assert collect_tuples(ledger.totals()) == []
    assert ledger.commit("load", batch_df)
    assert collect_tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_empty_batch_produces_no_totals(spark, no_docs, tokenizer, output_dir):
    ledger = TokenLedger(spark, output_dir)
    assert ledger.commit("nothing", count_tokens(no_docs, tokenizer))
    assert collect_tuples(ledger.totals()) == []
