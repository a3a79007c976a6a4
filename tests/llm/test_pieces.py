"""Test the transducer against the SentencePiece library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airside.llm.corpus import read_documents, resolve_tokenizer_path
from airside.llm.jobs import run_sentence_pieces
from airside.llm.pieces import DEFAULT_MODEL_FILE, decode_pieces, encode_pieces
from airside.llm.transducer import PieceTransducer
from airside.sources.tables import create_literal_df
from tests.llm.samples import assert_colliding_columns_preserved, make_documents
from tests.support.tables import collect_dicts, collect_tuples

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "a",
    "the",
    "ing",
    "=",
    "-",
    "0",
    "é",
    "日",
    "😀",
    "<s>",
    "<0x0A>",
]
FRAGMENTS += ["\N{COMBINING ACUTE ACCENT}", "ﬁ", "Ａ", "\x01", "𐍈"]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


def load_default_model() -> ModelProto:
    return ModelProto.FromString(
        resolve_tokenizer_path(DEFAULT_MODEL_FILE).read_bytes()
    )


def build_tokenizer_pair(
    model: ModelProto,
) -> tuple[PieceTransducer, SentencePieceProcessor]:
    return PieceTransducer(model), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@pytest.fixture(scope="module")
def bpe():
    return build_tokenizer_pair(load_default_model())


@pytest.fixture(scope="module")
def unigram():
    """Return unigram tokenizers with the default vocabulary, random log-probabilities and extra whitespace removal."""
    model = load_default_model()
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = -rng.randint(2048, 12_000) / 1024
    return build_tokenizer_pair(model)


@pytest.fixture(scope="module")
def rewriting():
    """Return tokenizers with NFKC normalisation and the default vocabulary minus its byte-fallback pieces."""
    model = load_default_model()
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    nfkc_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_model.normalizer_spec.precompiled_charsmap
    )
    return build_tokenizer_pair(model)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=TEXTS)
def test_encode_matches_sentencepiece(bpe, unigram, rewriting, text):
    for transducer, reference in (bpe, unigram, rewriting):
        assert transducer.encode(text).tolist() == reference.encode(text)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(ids=st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31_999))))
def test_decode_matches_sentencepiece(bpe, ids):
    transducer, reference = bpe
    assert transducer.decode(np.array(ids, int)) == reference.decode(ids)


def test_corpus_encoding_matches_sentencepiece(spark, corpus_dir, bpe):
    rows = collect_dicts(
        run_sentence_pieces(spark, corpus_dir).join(
            read_documents(spark, corpus_dir), "doc_id"
        )
    )
    assert [row["piece_ids"] for row in rows] == bpe[1].encode(
        [row["text"] for row in rows]
    )
    assert all(
        row["reversible"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, bpe):
    transducer, reference = bpe
    rows = collect_dicts(
        decode_pieces(
            encode_pieces(odd_docs, transducer).withColumnRenamed("text", "given"),
            transducer,
        )
    )
    assert_colliding_columns_preserved(rows)
    assert all(
        row["text"] == (row["given"] or "")
        and row["piece_ids"] == reference.encode(row["text"])
        for row in rows
    )
    assert (
        collect_dicts(decode_pieces(encode_pieces(no_docs, transducer), transducer))
        == []
    )


def test_flags_lossy_encoding_and_decodes_invalid_ids_as_unknown(spark, bpe):
    assert collect_tuples(
        encode_pieces(make_documents(spark, "a▁b"), bpe[0]), "reversible"
    ) == [(False,)]
    invalid_df = create_literal_df(
        spark, "piece_ids array<int>", [[None], [[None]], [[-5]], [[10**6]]]
    )
    assert collect_tuples(decode_pieces(invalid_df, bpe[0]), "text") == [
        ("",),
        *[(" ⁇ ",)] * 3,
    ]


def test_rejects_model_with_pieces_that_span_words():
    model = load_default_model()
    model.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="pieces that span words"):
        PieceTransducer(model)
