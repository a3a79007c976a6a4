"""Test quality metrics against brute-force and SQL references, and each rule against a text that violates it."""

import random
from collections import Counter

import duckdb
import pytest

from airside.jobs import load_reference_sql
from airside.llm.corpus import read_documents
from airside.llm.jobs import run_quality_rules
from airside.llm.quality import BASE_RULES, QualityRule, apply_quality_rules
from airside.sources.tables import export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    get_physical_plan,
    generate_text,
    make_documents,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

CLEAN_TEXT = "\n".join(
    f"The {generate_text(line, 5)} of {generate_text(-line, 5)}."
    for line in range(1, 11)
)


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def assert_metrics_match(rows: list[dict]) -> None:
    for row in rows:
        assert compute_expected_metrics(row["text"]).items() <= row.items()


def test_repetitive_text_metrics_match_reference(spark):
    rng = random.Random(0)
    corpus = [
        "".join(rng.choices(["a ", "b ", "A\n", "#|\r\n", "\n", "\t"], k=size))
        for size in range(120)
    ]
    assert_metrics_match(
        collect_dicts(
            apply_quality_rules(
                make_documents(spark, *corpus, "a " * 6, "a b " * 20_000)
            )
        )
    )


def test_edge_case_metrics_match_reference(odd_docs, no_docs):
    rows = collect_dicts(apply_quality_rules(odd_docs))
    assert_metrics_match(rows)
    assert_colliding_columns_preserved(rows)
    assert not any(row["kept"] for row in rows if not row["text"])
    assert collect_dicts(apply_quality_rules(no_docs)) == []


def test_each_rule_rejects_violating_text(spark):
    lines = CLEAN_TEXT.split("\n")
    failing_text_by_rule = {
        "too_short": "The text ends here.",
        "repeated_passages": CLEAN_TEXT + " " + CLEAN_TEXT.replace("\n", " "),
        "odd_word_length": CLEAN_TEXT + " " + "x" * 2000,
        "many_symbols": CLEAN_TEXT.replace(".", "##"),
        "few_stop_words": generate_text(0, 100),
        "few_letters": CLEAN_TEXT + " " + " ".join(str(10**7 + n) for n in range(100)),
        "shouting": CLEAN_TEXT.upper(),
        "repeated_lines": "\nMenu\n".join(lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": CLEAN_TEXT.replace(".", "..."),
    }
    results = collect_tuples(
        apply_quality_rules(
            make_documents(spark, CLEAN_TEXT, *failing_text_by_rule.values())
        ),
        "kept",
        "failed_rules",
    )
    assert results == [(True, []), *((False, [name]) for name in failing_text_by_rule)]


def test_thresholds_are_inclusive(spark):
    def make_text_with_ten_repeated_words(n_unique_words: int) -> str:
        return " ".join(["a b c d e", *map(str, range(n_unique_words)), "a b c d e"])

    corpus = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        make_text_with_ten_repeated_words(39),
        make_text_with_ten_repeated_words(40),
    ]
    assert [
        row["kept"]
        for row in collect_dicts(
            apply_quality_rules(make_documents(spark, *corpus), BASE_RULES)
        )
    ] == [False, True] * 2


def test_quality_filter_computes_metrics_once_without_shuffle(odd_docs):
    filtered_df = apply_quality_rules(odd_docs).filter("kept")
    assert_no_python_udfs(filtered_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_default_rules_agree_with_quality_labels(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    confusion_matrix = Counter(
        collect_tuples(
            run_quality_rules(spark, corpus_dir).join(labels_df, "doc_id"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_job_matches_reference_sql(spark, corpus_dir, odd_docs, tmp_path):
    sample_df = read_documents(spark, corpus_dir)
    docs_df = sample_df.union(odd_docs.select(*sample_df.columns))
    export_table(docs_df, str(tmp_path), "documents")
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = (
            connection.sql(load_reference_sql("quality_rules"))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(collect_dicts(run_quality_rules(spark, str(tmp_path))), expected)


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_smiles"):
        QualityRule("gloomy", "n_smiles", least=1)
