"""Language identification with a byte-level recurrent network (cf. Kocmi and Bojar, 2017).

Each text is split into consecutive windows, the network classifies every byte, and the per-byte
probabilities are averaged over the text. Windowing lets a long text be processed in parallel and
keeps the network's memory use independent of text length.

A fixed probability threshold cannot detect unknown languages, because equivalent labels such as ``en``
and ``en-US`` split the probability mass. Rejection is instead calibrated on the training examples: a text
is rejected if most of its characters are in unknown scripts, or if it scores far below its label's median.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import to_utf8_bytes, map_texts
from airside.llm.columns import text_or_empty
from airside.llm.gru import PADDING_ID, ByteNetwork, train_network
from airside.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Rejection reasons.
NO_LETTER = "no_letter"
UNKNOWN_SCRIPT = "unknown_script"
LOW_CONFIDENCE = "low_confidence"

# Minimum score as a fraction of the label's median. Below 0.5 so that texts mixing two known languages are kept.
MIN_CONFIDENCE = 0.4

_WINDOWS_PER_BLOCK = 1024
# Outside ASCII, a character's UTF-8 lead byte indicates its script. Continuation bytes and ASCII non-letters are ignored.
_SCRIPTLESS_BYTES = bytes({*range(0xC2)}.difference(string.ascii_lowercase.encode()))
# A lead byte counts as known if it occurs in at least this fraction of any one language's examples.
_MIN_FAMILIAR_BYTE_SHARE = 0.05


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. ``languages`` is in label order; if it is empty, ``network`` is None.

    Attributes:
        usual_scores: Per language, the median top probability of the examples labelled or predicted as that language.
        familiar_bytes: The UTF-8 lead bytes of the characters used by the known languages.
    """

    languages: tuple[str, ...]
    network: ByteNetwork | None
    usual_scores: tuple[float, ...] = ()
    familiar_bytes: bytes = b""

    def objection(
        self, text: bytes, probabilities: np.ndarray, min_confidence: float
    ) -> str | None:
        """Return the rejection reason for a text with these probabilities, or None if it is accepted."""
        script_bytes = _extract_script_bytes(text)
        if 2 * len(script_bytes.translate(None, self.familiar_bytes)) > len(
            script_bytes
        ):
            return UNKNOWN_SCRIPT
        is_low_confidence = (
            probabilities.max()
            < min_confidence * self.usual_scores[probabilities.argmax()]
        )
        return LOW_CONFIDENCE if is_low_confidence else None

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's mean probability per language, or zeros for an empty text."""
        windows, text_indices = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BLOCK):
            block = slice(start, start + _WINDOWS_PER_BLOCK)
            np.add.at(
                totals,
                text_indices[block],
                self.network.probabilities(windows[:, block]).sum(axis=0).T,
            )
        return totals / totals.sum(axis=1, keepdims=True).clip(min=np.finfo(float).tiny)


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = 600,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on a sample of the rows that have both ``text`` and ``lang``.

    Examples are deduplicated and never truncated. If no rows qualify, as with empty input, the model has no languages.

    Args:
        max_examples: Maximum sample size. The sample is balanced across languages and collected to
            the driver. Allow at least 100 examples per language.
        hidden_size: Hidden state size per direction. Increase it when there are many languages.
        steps: Minimum number of training steps. Training always runs full epochs over the entire sample.
    """
    sample = (
        _sample_examples(docs, max_examples, seed)
        .toArrow()
        .sort_by([("lang", "ascending"), ("bytes", "ascending")])
    )
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    texts = sample["bytes"].to_pylist()
    labels, (windows, text_indices) = (
        encoded_langs.indices.to_numpy(),
        _split_into_windows(texts),
    )
    network = train_network(windows, labels[text_indices], hidden_size, steps, seed)
    return _calibrate(
        LanguageIdentifier(tuple(encoded_langs.dictionary.to_pylist()), network),
        texts,
        labels,
    )


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full text), ``score`` (its probability) and ``rejection``.

    ``rejection`` is null for text in a known language, and otherwise ``no_letter``, ``unknown_script`` or
    ``low_confidence``. Null texts and texts without letters get ``und`` with score 0. If the model has no
    languages, every text gets that result, but only null or letterless texts are rejected. Ties are broken
    by the code point order of the labels. Predictions depend only on the text, so duplicate rows get
    identical results. Empty input returns no rows, and existing columns with these names are overwritten.
    """

    def predict(batch: pa.Array) -> dict:
        probabilities = identifier.probabilities(texts := to_utf8_bytes(batch))
        text_prob_pairs = zip(texts, probabilities, strict=True)
        return {
            "lang_pred": [
                identifier.languages[label] for label in probabilities.argmax(axis=1)
            ],
            "score": probabilities.max(axis=1).round(5),
            "rejection": [
                identifier.objection(*pair, min_confidence) for pair in text_prob_pairs
            ],
        }

    fallback_cols = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "rejection": F.when(~_has_letter(), NO_LETTER),
    }
    if not identifier.languages:
        return docs.withColumns(fallback_cols)
    predictions_df = map_texts(
        docs, predict, "lang_pred string, score double, rejection string"
    )
    return predictions_df.withColumns(
        {
            name: F.when(_has_letter(), F.col(name)).otherwise(fallback_cols[name])
            for name in fallback_cols
        }
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Run ``identify_languages`` and drop the rejected rows."""
    return (
        identify_languages(docs, identifier)
        .filter(F.isnull("rejection"))
        .drop("rejection")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_examples(docs: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return a deterministic, hash-based sample of ``lang`` and ``bytes``, stratified by language."""
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        "lang", F.col("text").cast("binary").alias("bytes")
    )
    lang_counts_df = materialize(labelled_df.groupBy("lang").count())
    approx_rank = (F.xxhash64(F.lit(seed), "bytes") / 2.0**64 + 0.5) * F.col("count")
    candidates_df = labelled_df.join(lang_counts_df, "lang").filter(
        (F.length("bytes") > 0) & (approx_rank <= max_examples)
    )
    examples_df = candidates_df.select(
        approx_rank.alias("place"), "lang", "bytes"
    ).distinct()
    return examples_df.orderBy("place", "lang").limit(max_examples).drop("place")


def _calibrate(
    identifier: LanguageIdentifier, texts: list[bytes], labels: np.ndarray
) -> LanguageIdentifier:
    probabilities = identifier.probabilities(texts)
    label_ids = range(len(identifier.languages))
    scores = probabilities.max(axis=1)
    predictions = probabilities.argmax(axis=1)
    median_scores = tuple(
        float(np.median(scores[(labels == label) | (predictions == label)]))
        for label in label_ids
    )
    has_byte = np.array(
        [
            np.bincount(
                np.frombuffer(_extract_script_bytes(text), np.uint8), minlength=256
            )
            > 0
            for text in texts
        ]
    )
    is_known_byte = np.any(
        [
            has_byte[labels == label].mean(axis=0) >= _MIN_FAMILIAR_BYTE_SHARE
            for label in label_ids
        ],
        axis=0,
    )
    return replace(
        identifier,
        usual_scores=median_scores,
        familiar_bytes=bytes(np.flatnonzero(is_known_byte).tolist()),
    )


def _extract_script_bytes(text: bytes) -> bytes:
    return text.lower().translate(None, _SCRIPTLESS_BYTES)


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased byte windows of shape (position, window), and each window's text index."""
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    index_in_text = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    valid_mask = (
        np.arange(WINDOW_BYTES)
        < (lengths[text_indices] - index_in_text * WINDOW_BYTES)[:, None]
    )
    windows = np.full(valid_mask.shape, PADDING_ID, np.int16)
    windows[valid_mask] = np.frombuffer(b"".join(texts).lower(), np.uint8)
    return windows.T, text_indices
