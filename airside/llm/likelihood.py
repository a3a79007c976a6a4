"""Score the likelihood of each text under language models trained on the corpus.

The main score comes from a byte-level context tree. A smoothed unigram word model provides a baseline.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.llm.columns import pack_columns, unpack_columns
from airside.llm.context_tree import (
    DEFAULT_DEPTH,
    make_byte_ngram_splitter,
    fit_context_tree,
)
from airside.llm.units import (
    MAX_FREQUENT_UNITS,
    UnitModel,
    UnitSplitter,
    count_units,
    sum_over_units,
)
from airside.sources.scratch import materialize

_SMOOTHING = 0.5
_MAX_UNHASHED_WORD_LENGTH = 32
_END_TOKEN = b""


def score_likelihood(
    docs: DataFrame,
    training: Column,
    depth: int = DEFAULT_DEPTH,
    max_frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Score each full, ASCII-lowercased text with models fitted on all rows matching ``training``.

    Null text is treated as empty, and its end token is still scored. Duplicate rows are each counted in
    training and each scored. With no training rows, every bit has probability 0.5. Empty input returns
    no rows. The texts are scanned twice, once to count and once to score, and are never shuffled.

    Returns:
        The input rows without ``text``, plus these columns (overwriting any with the same name):

        * ``n_tokens``: the word count plus one end token; ``n_known``: how many of those were seen in training;
        * ``train_tokens``: the total token count of the training rows;
        * ``base_score``: the log10 probability of the tokens under the unigram model with add-0.5 smoothing;
        * ``score``: the log10 probability of the bytes and end-of-text marker under the context tree;
        * ``bits_per_byte``: ``score`` as a per-byte code length, comparable across text lengths.
    """
    word_splitter = UnitSplitter(_tokenize, "binary")
    word_counts, ngram_counts = count_units(
        docs, [word_splitter, make_byte_ngram_splitter(depth)], training
    )
    word_log_probs, train_tokens = _fit_word_frequencies(word_counts)
    models = {
        "by_word": UnitModel(word_splitter, word_log_probs),
        "by_byte": fit_context_tree(ngram_counts, depth),
    }
    score_cols = {
        "n_tokens": F.col("by_word.n_units"),
        "n_known": F.col("by_word.n_known"),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": F.col("by_word.log10_p"),
        "score": F.col("by_byte.log10_p"),
        "bits_per_byte": -math.log2(10)
        * F.col("by_byte.log10_p")
        / F.col("by_byte.n_units"),
    }
    packed_df = pack_columns(docs, text=F.col("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    return unpack_columns(
        sum_over_units(packed_df, models, max_frequent_units).withColumns(score_cols),
        *score_cols,
    ).drop("text")


def _fit_word_frequencies(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the unigram log probabilities and training token count. Unseen words share one out-of-vocabulary entry."""
    total_tokens, vocab_size = counts.agg(
        null_as_zero(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    log10_p = F.log10(
        (F.col("count") + _SMOOTHING) / (total_tokens + _SMOOTHING * (vocab_size + 1))
    )
    return counts.withColumn("log10_p", log10_p), total_tokens


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the word and end tokens of the texts, and each token's text index.

    Long words are replaced by their digest, prefixed with a space so it cannot collide with a real word.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text_indices = (
        word_lists.flatten().cast(pa.binary()),
        pc.list_parent_indices(word_lists).to_numpy(),
    )
    lengths = pc.binary_length(words).to_numpy()
    if (is_long := lengths > _MAX_UNHASHED_WORD_LENGTH).any():
        digests = [
            b" " + hashlib.sha224(word).digest()
            for word in words.filter(is_long).to_pylist()
        ]
        words = pc.replace_with_mask(words, is_long, pa.array(digests))
    tokens = pa.concat_arrays(
        [words.filter(lengths > 0), pa.repeat(_END_TOKEN, len(texts))]
    )
    return tokens, np.concatenate([text_indices[lengths > 0], np.arange(len(texts))])
