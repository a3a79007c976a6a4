"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

The model is a logistic regression on the words and word prefixes in a passage. Labelled data tends to
mention some groups mostly in insults, so an unconstrained model learns the identity terms themselves. To
counter this, each labelled sentence that mentions a group is paired with copies that mention other groups,
and any score difference between them is penalised (counterfactual logit pairing; Garg et al., 2019).

A text's score is the maximum over its passages, in both training and inference, and weights are non-negative.
As a result, non-toxic text neither dilutes an insult nor accumulates a toxic score, regardless of its length.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence, Set
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import map_texts
from airside.llm.ragged import from_list_array, parent_indices
from airside.sources.scratch import materialize

# Terms for identity groups. Terms on the same line are swapped to generate counterfactuals.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "gay lesbian bisexual queer transgender nonbinary straight heterosexual homosexual",
        "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
        "muslims jews christians catholics protestants hindus buddhists sikhs atheists",
        "black white asian african european latino hispanic arab indian chinese mexican american",
        "women men girls boys immigrants refugees foreigners locals",
        "woman man girl boy immigrant refugee foreigner",
        "female male young elderly blind deaf disabled autistic",
    )
)

# Passages are sliding windows with 50% overlap.
PASSAGE_WORDS = 128
# L1 regularisation strength, which keeps the weights of uninformative features at 0.
SPARSITY = 0.5

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_STEM_LENGTH = 5
_MAX_UNHASHED_WORD_LENGTH = 64
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_TRAINING_STEPS = 400
_LEARNING_RATE = 1.0
_DROPOUT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: the bias and the per-feature weights, both in log-odds."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        passage_scores = (
            math.fsum(map(self.weights.get, passage))
            for passage in _extract_passage_features(text, self.weights.keys())
        )
        return float(_sigmoid(self.bias + max(passage_scores, default=0.0)))


@dataclass(frozen=True)
class Objective:
    """The training objective: cross-entropy loss plus L1 regularisation and the counterfactual penalty.

    Attributes:
        features: The feature indices of all passages, flattened.
        passages: The passage index of each entry in ``features``.
        examples: The example index of each passage.
        toxic: The label of each example.
        penalty: A matrix M over the leading features; the penalty is w'Mw.
    """

    features: np.ndarray
    passages: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    penalty: np.ndarray

    @classmethod
    def of(
        cls, examples: pa.ListArray, toxic: np.ndarray, penalty: np.ndarray
    ) -> "Objective":
        """Build the objective from each example's list of passages, where a passage is a list of feature indices."""
        features, passage_sizes = from_list_array(examples.flatten())
        return cls(
            features,
            parent_indices(passage_sizes),
            parent_indices(examples.value_lengths().to_numpy()),
            toxic,
            penalty,
        )

    def gradient(
        self, weights: np.ndarray, shown: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Compute the gradient at ``weights`` (bias last), using only the ``features`` entries selected by ``shown``.

        Each example's error is propagated to its highest-scoring passage, or split evenly among ties.
        """
        features = self.features[shown]
        passages = self.passages[shown]
        examples = self.examples
        passage_scores = np.bincount(passages, weights[features], len(examples))
        max_scores = np.zeros(len(self.toxic))
        np.maximum.at(max_scores, examples, passage_scores)
        errors = _sigmoid(weights[-1] + max_scores) - self.toxic
        is_max = passage_scores == max_scores[examples]
        passage_errors = (
            is_max
            * (errors / np.bincount(examples, is_max, len(errors)).clip(min=1))[
                examples
            ]
        )
        gradient = np.append(
            np.bincount(features, passage_errors[passages], len(weights) - 1)
            + SPARSITY,
            errors.sum(),
        )
        gradient[: len(self.penalty)] += 2 * self.penalty @ weights[: len(self.penalty)]
        return gradient


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on a sample of the labelled documents.

    Features are extracted and counted in Spark. Only those associated with toxicity are collected to the
    driver, with no limit on their number. Texts are deduplicated, and each ``doc_id`` contributes one text.
    Without any labels, the model scores every text as unlikely to be toxic.

    Args:
        labels: Rows with ``doc_id`` and ``toxic``. Nulls are ignored, and conflicting labels resolve to 1.
        max_examples: Maximum number of labelled documents to sample.
        fairness: Weight of the counterfactual penalty; 0 disables it.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples, seed))
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_examples):
        return ToxicityModel(
            math.log((n_toxic + 0.1) / (n_examples - n_toxic + 0.9)), {}
        )

    identity_features, moments = compute_swap_moments(examples, identity_terms)
    vocabulary = list(
        dict.fromkeys(
            [
                *identity_features,
                *_select_significant_features(examples, n_toxic / n_examples),
            ]
        )
    )
    feature_to_index = {feature: index for index, feature in enumerate(vocabulary)}

    def encode_batch(texts: pa.Array) -> dict:
        passages_per_text = (
            _extract_passage_features(text, feature_to_index.keys())
            for text in texts.to_pylist()
        )
        return {
            "passages": [
                sorted(
                    sorted(map(feature_to_index.get, passage)) for passage in passages
                )
                for passages in passages_per_text
            ]
        }

    encoded_table = (
        map_texts(examples, encode_batch, "passages array<array<int>>")
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )
    toxic = encoded_table["toxic"].to_numpy().astype(float)
    objective = Objective.of(
        encoded_table["passages"].combine_chunks(),
        toxic,
        fairness * n_examples * moments,
    )
    *weights, bias = _minimise(objective, len(vocabulary), seed).tolist()
    return ToxicityModel(
        bias,
        {
            feature: weight
            for feature, weight in zip(vocabulary, weights, strict=True)
            if weight
        },
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (from 0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the text and covers every passage, so duplicate rows get the same result and
    length alone does not raise it. A null or empty text gets the model's minimum score. Empty input returns
    no rows. Existing columns with these two names are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": [model.score(text) for text in texts.to_pylist()]}

    return map_texts(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_features(words: Iterable[str]) -> set[str]:
    """Return the distinct words and their prefixes. Very long words are replaced by their hash."""
    distinct_words = set(words)
    prefixes = [
        word[:_STEM_LENGTH] + "-"
        for word in distinct_words
        if len(word) >= _STEM_LENGTH
    ]
    long_words = [
        word for word in distinct_words if len(word) > _MAX_UNHASHED_WORD_LENGTH
    ]
    return distinct_words.difference(long_words).union(
        prefixes, (hashlib.sha224(word.encode()).hexdigest() for word in long_words)
    )


def _extract_passage_features(text: str, vocabulary: Set[str]) -> set[frozenset[str]]:
    """Return the distinct, non-empty sets of in-vocabulary features of the text's passages."""
    half_passages = [
        vocabulary & _extract_features(words)
        for words in batched(_tokenize(text), PASSAGE_WORDS // 2)
    ]
    return {
        frozenset(first | second)
        for first, second in pairwise([*half_passages, set()])
        if first or second
    }


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts, returning ``digest``, ``text`` and ``toxic``."""
    doc_labels_df = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
    )
    matched_labels_df = doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels_df = matched_labels_df.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    sampled_docs_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = sampled_docs_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return texts_df.groupBy(F.xxhash64("text").alias("digest"), "text").agg(
        F.bool_or("toxic").alias("toxic")
    )


def _select_significant_features(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Return the features whose rate of toxic examples is significantly above the overall rate, using a G-test."""

    def extract_batch(texts: pa.Array) -> dict:
        return {
            "features": [
                list(_extract_features(_tokenize(text))) for text in texts.to_pylist()
            ]
        }

    def compute_g_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (F.count("*") * expected_rate)),
        ).otherwise(0.0)

    n_toxic = F.count_if("toxic")
    n_non_toxic = F.count_if(~F.col("toxic"))
    g_statistic = compute_g_term(n_toxic, toxic_rate) + compute_g_term(
        n_non_toxic, 1 - toxic_rate
    )
    association_strength = F.when(
        n_toxic > F.count("*") * toxic_rate, g_statistic
    ).alias("strength")
    features_df = map_texts(examples, extract_batch, "features array<string>")
    exploded_df = features_df.select("toxic", F.explode("features").alias("feature"))
    significant_df = (
        exploded_df.groupBy("feature")
        .agg(association_strength)
        .filter(F.col("strength") > _CHI_SQUARED_THRESHOLD)
    )
    return sorted(row.feature for row in significant_df.collect())


def _generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[set[str], set[str]]]:
    """Yield the removed and added features for every swap of one identity term in one sentence."""
    for words in (
        set(_tokenize(sentence)) for sentence in _SENTENCE_END_PATTERN.split(text)
    ):
        for terms in identity_terms:
            for term in words.intersection(terms):
                unchanged = _extract_features(words - {term})
                for replacement in set(terms) - {term}:
                    before = _extract_features([term]) - unchanged
                    after = _extract_features([replacement]) - unchanged
                    yield before - after, after - before


def compute_swap_moments(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], np.ndarray]:
    """Return the identity features and the matrix M such that w'Mw is the mean squared log-odds change per swap.

    Swaps are aggregated in Spark by the features they remove and add, so the term list bounds the collected row count.
    """

    def count_swaps(text: str) -> list[tuple]:
        counterfactuals = _generate_counterfactuals(text, identity_terms)
        swap_counts = Counter(
            (tuple(sorted(removed)), tuple(sorted(added)))
            for removed, added in counterfactuals
        )
        return [
            (removed, added, count) for (removed, added), count in swap_counts.items()
        ]

    def count_swaps_batch(texts: pa.Array) -> dict:
        return {"swaps": [count_swaps(text) for text in texts.to_pylist()]}

    swaps_df = map_texts(
        examples,
        count_swaps_batch,
        "swaps array<struct<lost: array<string>, gained: array<string>, times: long>>",
    )
    swap_totals = (
        swaps_df.select(F.inline("swaps"))
        .groupBy("lost", "gained")
        .agg(F.sum("times"))
        .collect()
    )
    identity_features = sorted(
        _extract_features(term for terms in identity_terms for term in terms)
    )
    moments = np.zeros((len(identity_features), len(identity_features)))
    for removed, added, count in swap_totals:
        feature_delta = np.array(
            [(feature in added) - (feature in removed) for feature in identity_features]
        )
        moments += count * np.outer(feature_delta, feature_delta)
    return identity_features, moments / max(
        sum(count for _, _, count in swap_totals), 1
    )


def _minimise(objective: Objective, n_features: int, seed: int) -> np.ndarray:
    """Minimise the objective with projected AdaGrad and return the weights, with the bias last.

    Each step applies feature dropout, so that an insult that only co-occurs with others in the training
    data still learns its own weight. A feature is dropped from all passages of an example at once.
    """
    toxic_rate = objective.toxic.mean()
    rng = np.random.default_rng(seed)
    weights = np.append(np.zeros(n_features), math.log(toxic_rate / (1 - toxic_rate)))
    squared_gradient_sums = np.ones(n_features + 1)
    example_feature_pairs, pair_indices = np.unique(
        objective.examples[objective.passages] * n_features + objective.features,
        return_inverse=True,
    )
    for _ in range(_TRAINING_STEPS):
        gradient = objective.gradient(
            weights,
            shown=(rng.random(len(example_feature_pairs)) >= _DROPOUT)[pair_indices],
        )
        squared_gradient_sums += gradient * gradient
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums)
        weights[:-1] = weights[:-1].clip(min=0)
    return weights


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
