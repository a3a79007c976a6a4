"""Test language identification: network gradients, held-out accuracy and pooling over whole texts."""

import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.llm.corpus import in_fold, read_documents
from airside.llm.gru import PADDING_ID, ByteNetwork, whole_epochs
from airside.llm.jobs import run_languages
from airside.llm.language import (
    WINDOW_BYTES,
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from airside.sources.tables import get_export_path, export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

IMBALANCED_ROWS = [
    (n, generate_text(n, 40, lang), lang, None, None)
    for n, lang in enumerate(["north"] * 300 + ["south"] * 6)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return fit_language_identifier(
        documents(spark, IMBALANCED_ROWS), max_examples=20, steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            param + rng.normal(0, 0.5, param.shape)
            for param in ByteNetwork.untrained(3, 4, rng)
        )
    )
    windows = np.array([[1, 2, 1, 0, 2], [2, 0, 0, PADDING_ID, PADDING_ID]]).T
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PADDING_ID]
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_pooled_probabilities_match_per_byte_reference(identifier):
    input_weights, recurrent_weights, output_weights = identifier.network

    def compute_hidden_states(window: bytes, direction: int) -> list[np.ndarray]:
        states = [np.zeros(input_weights.shape[-1])]
        for byte in window:
            input_proj, hidden_proj = input_weights[direction, :, byte], [
                states[-1] @ weights for weights in recurrent_weights[direction]
            ]
            update, reset = (
                np.clip(0.5 + (input_proj[gate] + hidden_proj[gate]) / 4, 0, 1)
                for gate in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    def pool_probabilities(text: bytes) -> np.ndarray:
        exp_logits = [
            np.exp(
                output_weights[0] @ forward_state + output_weights[1] @ backward_state
            )
            for window in (
                text[start : start + WINDOW_BYTES].lower()
                for start in range(0, len(text), WINDOW_BYTES)
            )
            for forward_state, backward_state in zip(
                compute_hidden_states(window, 0),
                compute_hidden_states(window[::-1], 1)[::-1],
                strict=True,
            )
        ]
        return np.mean([row / row.sum() for row in exp_logits], axis=0)

    corpus = [
        f"{generate_text(1, 20).title()} {generate_text(2, 9, 'south')}".encode(),
        b"x",
        b"k" * WINDOW_BYTES,
    ]
    assert identifier.probabilities(corpus) == pytest.approx(
        np.array([*map(pool_probabilities, corpus)]), abs=1e-5
    )


@pytest.mark.parametrize("count", [1, 700, 30_000])
def test_training_samples_every_window_equally_often(count):
    batches = whole_epochs(count, 40, np.random.default_rng(0))
    assert len(batches) >= 40
    assert max(map(len, batches)) <= 256
    assert len(set(np.bincount(np.concatenate(batches), minlength=count))) == 1


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = read_documents(spark, corpus_dir)
    predictions = run_languages(spark, corpus_dir)
    rows = collect_dicts(predictions.join(docs, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )

    masked_docs = docs.withColumn(
        "lang", F.when(in_fold(2, folds=4), "other").otherwise(F.col("lang"))
    )
    export_table(masked_docs, str(tmp_path), "documents")
    assert_same_rows(
        collect_dicts(run_languages(spark, str(tmp_path))), collect_dicts(predictions)
    )


@pytest.mark.parametrize("every", [100, 3], ids=["rare variants", "equal variants"])
def test_language_label_variants_do_not_cause_rejections(spark, corpus_dir, every):
    variant = F.when(
        F.col("lang") == "en",
        F.get(F.lit(["EN", "en-US"]), (F.col("doc_id") % every).cast("int")),
    )
    docs = read_documents(spark, corpus_dir)
    identifier = fit_language_identifier(
        docs.withColumn("lang", F.coalesce(variant, "lang")), steps=150
    )
    quality_labels = spark.read.parquet(get_export_path(corpus_dir, "labels"))
    english_rows = collect_dicts(
        identify_languages(docs.filter("lang = 'en'"), identifier).join(
            quality_labels, "doc_id", "left"
        )
    )
    assert np.mean([row["rejection"] is None for row in english_rows]) >= 0.99
    assert (
        every == 3
        or np.mean([row["lang_pred"] == "en" for row in english_rows if row["quality"]])
        > 0.95
    )

    rejected_docs = identify_languages(
        make_documents(spark, "日本語の文章です", "Это не латиница, OK?", "123 !!!"),
        identifier,
    )
    assert collect_tuples(rejected_docs, "rejection") == [
        ("unknown_script",),
        ("unknown_script",),
        ("no_letter",),
    ]


def test_low_confidence_threshold_is_relative_to_typical_language_score(identifier):
    calibrated = replace(identifier, usual_scores=(0.95, 0.3))
    assert calibrated.objection(b"kator", np.array([0.3, 0.2]), 0.4) == "low_confidence"
    assert calibrated.objection(b"kator", np.array([0.2, 0.3]), 0.4) is None


def test_long_text_is_scored_without_truncation(spark, identifier):
    prefix = generate_text(0, 10_000, "north")
    suffix = generate_text(0, 40_000, "south")
    ((language, score),) = collect_tuples(
        identify_languages(make_documents(spark, prefix + suffix), identifier),
        "lang_pred",
        "score",
    )
    assert language == "south"
    assert score == pytest.approx(
        len(suffix.encode()) / len((prefix + suffix).encode()), abs=0.05
    )


def test_unseen_script_gets_uniform_score_and_is_rejected(spark, identifier):
    identified = identify_languages(make_documents(spark, "日本語"), identifier)
    assert collect_tuples(identified, "lang_pred", "score", "rejection") == [
        ("north", 0.5, "unknown_script")
    ]


def test_training_is_independent_of_row_order(spark, identifier):
    retrained = fit_language_identifier(
        documents(spark, IMBALANCED_ROWS[::-1]).repartition(3),
        max_examples=20,
        steps=40,
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_edge_case_rows_without_letters_are_undetermined(odd_docs):
    rows = collect_dicts(
        identify_languages(odd_docs, fit_language_identifier(odd_docs, steps=5))
    )
    assert_colliding_columns_preserved(rows, "score")
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (("north", "south") if has_letter else ("und",))
        assert 0.5 <= row["score"] <= 1 if has_letter else row["score"] == 0


def test_all_texts_are_undetermined_without_training_data(spark, no_docs, identifier):
    untrained = fit_language_identifier(no_docs)
    assert collect_tuples(
        identify_languages(make_documents(spark, "words"), untrained),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_dicts(identify_languages(no_docs, identifier)) == []
