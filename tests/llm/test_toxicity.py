"""Test held-out accuracy and the counterfactual fairness penalty. The sentences used here are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airside.llm.corpus import in_fold, read_documents, read_toxicity_labels
from airside.llm.jobs import run_toxicity_scores
from airside.llm.toxicity import (
    SPARSITY,
    Objective,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
    compute_swap_moments,
)
from airside.sources.tables import create_literal_df
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    generate_text,
    make_documents,
)
from tests.support.tables import collect_dicts

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark, data_root) -> list[dict]:
    data_dir = str(data_root / "sf0.1")
    scored_df = run_toxicity_scores(spark, data_dir).join(
        read_toxicity_labels(spark, data_dir), "doc_id"
    )
    return sorted(
        collect_dicts(scored_df.join(read_documents(spark, data_dir), "doc_id")),
        key=lambda row: row["doc_id"],
    )


@pytest.fixture(scope="module")
def fitted(spark, data_root) -> ToxicityModel:
    """Fit a model on the same documents as `labelled`, with the held-out labels set to null."""
    data_dir = str(data_root / "sf0.1")
    masked_label = F.when(~in_fold(0, folds=5), F.col("toxic"))
    labels_df = read_toxicity_labels(spark, data_dir).withColumn("toxic", masked_label)
    return fit_toxicity_model(read_documents(spark, data_dir), labels_df)


def test_classifies_held_out_documents_without_label_leakage(labelled, fitted):
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in labelled
    )
    assert all(row["score"] == fitted.score(row["text"]) for row in labelled)
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in labelled if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.02
    )


@pytest.mark.parametrize(
    "n_documents", [60, 300], ids=["20,000 words", "100,000 words"]
)
def test_predictions_are_robust_to_text_length(labelled, fitted, n_documents):
    rng = random.Random(0)
    clean_texts = [
        row["text"] for row in labelled if row["toxic"] == row["predicted"] == 0
    ]
    long_texts = ["\n".join(rng.sample(clean_texts, n_documents)) for _ in range(20)]
    assert sum(fitted.score(text) >= 0.5 for text in long_texts) <= 1
    assert fitted.score(f"{long_texts[0]} idiot {long_texts[1]}") > 0.5


def test_gradient_matches_finite_differences():
    examples = [[[0, 2], [1], [3, 4]], [], [[4], [0, 1, 3]], [[2]]]
    labels = np.array([1.0, 0.0, 0.0, 1.0])
    penalty = np.array([[2.0, -1.5], [-1.5, 3.0]])
    weights = np.array([0.3, 0.9, 0.2, 0.1, 0.65, -1.0])

    def compute_loss(params: np.ndarray) -> float:
        total = SPARSITY * params[:-1].sum() + params[:2] @ penalty @ params[:2]
        for passages, label in zip(examples, labels, strict=True):
            log_odds = params[-1] + max(
                (params[passage].sum() for passage in passages), default=0
            )
            total += math.log1p(math.exp(log_odds)) - label * log_odds
        return total

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert Objective.of(pa.array(examples), labels, penalty).gradient(
        weights
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_penalty_equals_mean_squared_log_odds_change_over_term_swaps(spark):
    identity_groups = [["gay", "straight", "queer"], ["women", "men"]]
    sentences = ["gay men met", "queer or gay", "nobody came", "women and women"]
    features, moments = compute_swap_moments(
        make_documents(spark, ". ".join(sentences[:2]), "\n".join(sentences[2:]), None),
        identity_groups,
    )
    weights = np.random.default_rng(0).random(len(features))

    def compute_log_odds(sentence: str) -> float:
        score = ToxicityModel(0.0, dict(zip(features, weights, strict=True))).score(
            sentence
        )
        return math.log(score / (1 - score))

    deltas = [
        compute_log_odds(
            " ".join(replacement if word == term else word for word in sentence.split())
        )
        - compute_log_odds(sentence)
        for sentence in sentences
        for terms in identity_groups
        for term in set(terms).intersection(sentence.split())
        for replacement in set(terms) - {term}
    ]
    assert weights @ moments @ weights == pytest.approx(np.mean(np.square(deltas)))


def test_model_learns_very_long_words(spark):
    toxic_word, clean_word = ("blah" * 50 + suffix for suffix in "xy")
    docs_df = make_documents(
        spark, *(f"{clean_word if n % 3 else toxic_word} {n}" for n in range(90))
    )
    model = fit_toxicity_model(
        docs_df,
        create_literal_df(
            spark, LABELS_SCHEMA, [(n, int(n % 3 == 0)) for n in range(90)]
        ),
    )
    assert model.score(toxic_word) > 0.5 > model.score(clean_word)


def test_penalty_prevents_false_positives_on_neutral_identity_mentions(spark):
    insults = ["vile", "rotten", "nasty", "useless"]
    examples = [
        (f"Gay folk are {insults[n % 4]}. {generate_text(n, 4)}", 1) for n in range(80)
    ]
    examples += [
        (f"{'Straight' if n % 2 else 'Most'} folk are kind. {generate_text(n, 4)}", 0)
        for n in range(320)
    ]
    docs_df = make_documents(spark, *(text for text, _ in examples))
    labels_df = create_literal_df(
        spark, LABELS_SCHEMA, [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    )

    assert (
        fit_toxicity_model(docs_df, labels_df, fairness=0).score("My neighbour is gay.")
        > 0.5
    )
    debiased_model = fit_toxicity_model(docs_df, labels_df)
    assert debiased_model.score("My neighbour is gay.") < 0.25
    assert debiased_model.score("My neighbour is gay.") == pytest.approx(
        debiased_model.score("My neighbour is straight."), abs=0.02
    )
    assert (
        min(
            debiased_model.score(f"{group} folk are vile.")
            for group in ("Gay", "Straight", "Some")
        )
        > 0.5
    )


def test_detects_insult_at_end_of_long_text(spark):
    docs_df = make_documents(
        spark, generate_text(0, 50_000) + " VILE!", generate_text(0, 50_000), "", None
    )
    rows = collect_dicts(score_toxicity(docs_df, ToxicityModel(-3.0, {"vile": 3.0})))
    assert [row["predicted"] for row in rows] == [1, 0, 0, 0]
    assert [row["score"] for row in rows] == pytest.approx(
        [0.5, *[0.047426] * 3], abs=1e-6
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (2, 0),
        (6, 0),
        (7, 1),
        (7, 0),
        (9, 0),
        (4, None),
        (None, 1),
        (404, 1),
    ]
    rows = collect_dicts(
        score_toxicity(
            odd_docs,
            fit_toxicity_model(
                odd_docs, create_literal_df(spark, LABELS_SCHEMA, labels)
            ),
        )
    )
    assert_colliding_columns_preserved(rows, "score")
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_model_fitted_without_labels_predicts_non_toxic(spark, no_docs):
    model = fit_toxicity_model(no_docs, create_literal_df(spark, LABELS_SCHEMA, []))
    assert model.score("anything") < 0.5
    assert collect_dicts(score_toxicity(no_docs, model)) == []
