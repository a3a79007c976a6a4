"""Tokenizers whose tokens spell out bytes, so that the tokens of two of them can be laid over one text.

Both kinds read a text with a space before it, and never let a token run on into the space before the next
word. So texts are cut before such spaces, and each distinct word is encoded only once while it keeps recurring.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airside.llm.batches import to_utf8_bytes, byte_lengths
from airside.llm.normaliser import SPACE_MARK
from airside.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    join_byte_lists,
    concat_ranges,
    segment_sums,
)

REMEMBERED_BYTES = 2**21

# New words are encoded this many to a call, which halves the cost of a word.
_WORDS_PER_CALL = 128
# The bytes that a byte-level vocabulary writes as themselves. It writes the others, in order, as U+0100 and on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The bytes with which a white-space character can begin in UTF-8, and those with which a space or its mark ends.
_WHITESPACE_FIRST_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_LAST_BYTES = (0x20, SPACE_MARK.encode()[-1])


class SerializedTokenizer(ABC):
    """A tokenizer, held as the contents of its file so that it can be sent to tasks."""

    @property
    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, by id."""

    @abstractmethod
    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        """The ids for a space and each text. The names of special tokens are ordinary text."""

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset 0, and that at which each of some consecutive tokens ends."""
        return sizes_to_offsets(byte_lengths(self.spellings)[ids])


@dataclass(frozen=True)
class ByteLevelTokenizer(SerializedTokenizer):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str

    def __post_init__(self) -> None:
        splitter = json.loads(self.definition)["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError(
                "only a byte-level tokenizer that splits texts into words can be aligned"
            )

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        unprintable = sorted({*range(256)}.difference(_PRINTABLE_BYTES))
        as_byte = dict(enumerate(unprintable, start=0x100))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            entry.translate(as_byte).encode("latin-1", "replace") for entry in entries
        )

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        # Batches of one text keep the library to one thread, which is all that a task has.
        return (
            self._tokenizer.encode_batch_fast([f" {text}"], add_special_tokens=False)[
                0
            ].ids
            for text in texts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer


@dataclass(frozen=True)
class SentencePieceTokenizer(SerializedTokenizer):
    """A SentencePiece model, which puts the space before a text by itself."""

    model: bytes

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        pieces = self._processor.id_to_piece([*range(self._processor.get_piece_size())])
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces):
            raise ValueError("a model with pieces that span words cannot be aligned")
        return pa.array(
            (
                bytes.fromhex(piece[3:-1])
                if self._processor.is_byte(id_)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for id_, piece in enumerate(pieces)
        )

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


def load_tokenizer(path: str | Path) -> SerializedTokenizer:
    """The tokenizer in a ``.json`` file, or the SentencePiece model in any other."""
    contents = Path(path).read_bytes()
    return (
        ByteLevelTokenizer(contents.decode())
        if Path(path).suffix == ".json"
        else SentencePieceTokenizer(contents)
    )


class WordEncoder:
    """Encodes texts word by word with several tokenizers, and remembers the latest ``REMEMBERED_BYTES`` of words."""

    def __init__(self, spellers: Sequence[SerializedTokenizer]) -> None:
        self.spellers = spellers
        self._known = self._encoded(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Per tokenizer, each text's ids. A text has none if it is empty, or if any tokenizer misspells it."""
        words, n_words = _split_words(texts)
        words = words.dictionary_encode()
        entries = [
            from_list_array(ids)
            for ids in self._recall(words.dictionary).drop_columns("word").columns
        ]
        is_misspelled = np.any([sizes == 0 for _, sizes in entries], axis=0)
        is_faithful = segment_sums(is_misspelled[words.indices], n_words) == 0
        kept = words.indices.to_numpy()[np.repeat(is_faithful, n_words)]
        return [
            to_list_array(
                ids[concat_ranges(sizes_to_offsets(sizes)[kept], sizes[kept])],
                segment_sums(sizes[kept], n_words * is_faithful),
            )
            for ids, sizes in entries
        ]

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        """The entries of some distinct words, in their order."""
        places = pc.index_in(self._known["word"], value_set=words)
        found = places.drop_null().to_numpy()
        missing = np.setdiff1d(np.arange(len(words)), found, assume_unique=True)
        current = pa.concat_batches(
            [self._known.filter(places.is_valid()), self._encoded(words.take(missing))]
        )
        known = pa.concat_batches([current, self._known.filter(places.is_null())])
        self._known = known[
            : np.searchsorted(np.cumsum(byte_lengths(known["word"])), REMEMBERED_BYTES)
        ]
        return current.take(np.argsort(np.concatenate([found, missing])))

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        ids = {
            f"ids_{number}": _word_ids(speller, words)
            for number, speller in enumerate(self.spellers)
        }
        return pa.record_batch({"word": words, **ids})


def _word_ids(speller: SerializedTokenizer, words: pa.Array) -> pa.ListArray:
    """Each word's ids, or none if they do not spell it. The words of a misspelled call are tried again alone."""
    data = np.frombuffer(join_byte_lists(words, [len(words)])[0].as_py(), np.uint8)
    lengths = byte_lengths(words)
    opens_call = ~_opens_word(data, sizes_to_offsets(lengths)[:-1]) | (
        np.arange(len(words)) % _WORDS_PER_CALL == 0
    )
    while True:
        n_words = np.diff(np.flatnonzero(opens_call), append=len(words))
        calls = join_byte_lists(words, n_words)
        ids = pa.array(
            speller.encode([call[1:].decode() for call in calls.to_pylist()]),
            pa.list_(pa.int32()),
        )
        is_exact = pc.equal(
            join_byte_lists(
                speller.spellings.take(ids.values), from_list_array(ids)[1]
            ),
            calls,
        )
        is_spelled = np.repeat(is_exact.to_numpy(zero_copy_only=False), n_words)
        if opens_call[~is_spelled].all():
            tokens = ids.filter(is_exact).flatten().to_numpy()
            return to_list_array(
                tokens,
                np.diff(
                    np.searchsorted(
                        speller.ends(tokens), sizes_to_offsets(lengths * is_spelled)
                    )
                ),
            )
        opens_call |= ~is_spelled


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The non-empty texts, each after a space, cut before every space that surely opens a word; and their counts."""
    spaced = b"".join(
        chain.from_iterable((b" ", text) for text in to_utf8_bytes(texts) if text)
    )
    data = np.frombuffer(spaced, np.uint8)
    lengths = byte_lengths(texts)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    text_bounds = sizes_to_offsets(lengths + (lengths > 0))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[_opens_word(data, spaces)]] = is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(spaced)]
    )
    return words, np.diff(np.searchsorted(cuts, text_bounds))


def _opens_word(data: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """Whether what lies before each space and what lies from it on are encoded alike, together or apart."""
    return ~np.isin(data[spaces - 1], _SPACE_LAST_BYTES) & ~np.isin(
        data[spaces + 1], _WHITESPACE_FIRST_BYTES
    )
