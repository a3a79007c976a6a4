"""A SentencePiece model compiled into weighted finite-state transducers.

A word is encoded by the shortest path, in the tropical semiring, through the composition

    input ∘ normaliser ∘ lexicon ∘ merge filter

The *normaliser* rewrites characters and marks spaces. The *lexicon* is a trie that returns to its root
after each piece, with byte-fallback arcs for out-of-vocabulary characters (or arcs to the unknown piece,
if the model has no byte fallback). A unigram model weights these arcs by negative log-probability.
BPE scores are merge ranks, which are not additive, so for BPE the *merge filter* supplies the weights:
0 between two adjacent pieces that BPE merging would leave unchanged, and infinity otherwise. The only
path made up of such pairs is the model's own encoding (Berglund, Martens and van der Merwe, 2024).
The composition is lazy and expands only the states that an input reaches.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airside.llm.normaliser import SPACE_MARK, Normaliser

_PieceType = ModelProto.SentencePiece
_WORD_PATTERN = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+")
_TERMINAL_KEY = ""
_FALLBACK_PENALTY = 10.0
_CACHE_ENTRIES = 2**18
_MAX_CACHED_WORD_LENGTH = 32
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceTransducer:
    """An encoder and decoder that matches the SentencePiece model it was compiled from.

    Raises ``ValueError`` if the model uses unsupported features, rather than producing a different encoding.
    """

    def __init__(self, model: ModelProto) -> None:
        _check_supported(model)
        self._normaliser = Normaliser(model)
        self._has_bytes = model.trainer_spec.byte_fallback
        self._merges = model.trainer_spec.model_type == TrainerSpec.BPE
        self._unknown_id = model.trainer_spec.unk_id
        self._ids = {
            entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)
        }
        self._scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == _PieceType.NORMAL
        }
        self._spellings = np.array(
            [_piece_to_bytes(entry, model) for entry in model.pieces], object
        )
        self._opens_word = [
            entry.piece.startswith(SPACE_MARK) for entry in model.pieces
        ]
        self._fallback_weight = (
            0.0 if self._merges else _FALLBACK_PENALTY - min(self._scores.values())
        )
        self._segments = _build_segment_pattern(self._scores)
        self._lexicon: dict = {}
        for piece, score in self._scores.items():
            state = self._lexicon
            for character in piece:
                state = state.setdefault(character, {})
            state[_TERMINAL_KEY] = (piece, 0.0 if self._merges else -score)

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceTransducer":
        """Compile a ``.model`` file."""
        return cls(ModelProto.FromString(Path(path).read_bytes()))

    def __getstate__(self) -> dict:
        """Exclude the caches when pickling; each process builds its own."""
        return {
            name: value for name, value in vars(self).items() if not callable(value)
        }

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as piece ids. No arc crosses a word boundary, so paths can be cached per word."""
        encode_cached = self._cached_word_ids
        words = self._segments.findall(self._normaliser.apply(text))
        encoded_words = [
            (
                encode_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._word_ids(word)
            )
            for word in words
        ]
        ids = np.frombuffer(b"".join(encoded_words), np.int32)
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        return (
            ids
            if self._has_bytes
            else ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ids to text. Out-of-range ids map to the unknown piece, and invalid UTF-8 bytes to U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        text_bytes = b"".join(self._spellings[ids].tolist())
        has_leading_space = next(
            (
                self._opens_word[piece_id]
                for piece_id in ids
                if self._spellings[piece_id]
            ),
            False,
        )
        if has_leading_space and self._normaliser.owns_leading_space:
            text_bytes = text_bytes[1:]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return text_bytes.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _word_ids(self, word: str) -> bytes:
        ids = array("i")
        for piece in self._shortest_path(word):
            if piece in self._scores:
                ids.append(self._ids[piece])
            elif self._has_bytes:
                ids.extend(self._ids[f"<0x{byte:02X}>"] for byte in piece.encode())
            else:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _shortest_path(self, word: str) -> list[str]:
        """Split a word into pieces with Dijkstra's algorithm, breaking ties by the furthest position.

        Merge filter arcs are evaluated lazily. The filter's state is the last piece, and only one reaches each position.
        """
        length = len(word)
        may_follow = self._may_follow
        last_piece = {0: ""}
        arc_heap, distance, position = [], 0.0, 0
        while position < length:
            state, end = self._lexicon, position
            while end < length and (state := state.get(word[end])):
                end += 1
                if terminal := state.get(_TERMINAL_KEY):
                    heappush(
                        arc_heap, (distance + terminal[1], -end, position, terminal[0])
                    )
            if word[position] not in self._scores:
                heappush(
                    arc_heap,
                    (
                        distance + self._fallback_weight,
                        -position - 1,
                        position,
                        word[position],
                    ),
                )
            while True:
                distance, negated_end, start, piece = heappop(arc_heap)
                if (position := -negated_end) not in last_piece and may_follow(
                    last_piece[start], piece
                ):
                    break
            last_piece[position] = piece

        path = []
        while length:
            path.append(last_piece[length])
            length -= len(last_piece[length])
        return path[::-1]

    def _stay_apart(self, previous_piece: str, piece: str) -> bool:
        """Evaluate a merge filter arc: return whether BPE-merging both pieces' characters reproduces the same pieces."""
        if not self._merges:
            return True
        symbols = list(previous_piece + piece)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([previous_piece, piece] if previous_piece else [piece])

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_CACHE_ENTRIES)(self._stay_apart)

    @cached_property
    def _cached_word_ids(self) -> Callable[[str], bytes]:
        return lru_cache(_CACHE_ENTRIES)(self._word_ids)


def _build_segment_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text before spaces and wherever it enters or leaves the vocabulary's main alphabet.

    The main alphabet is the most frequent character plus all characters transitively connected to it by sharing
    a piece, so no piece crosses a split. Separating words from punctuation leaves far fewer distinct words to search.
    """
    piece_char_sets = [set(piece) - {SPACE_MARK} for piece in pieces]
    alphabet = {Counter(chain.from_iterable(piece_char_sets)).most_common(1)[0][0]}
    while (
        connected_chars := set().union(
            *(char_set for char_set in piece_char_sets if char_set & alphabet)
        )
        - alphabet
    ):
        alphabet |= connected_chars
    letters = re.escape("".join(sorted(alphabet)))
    return re.compile(
        f"{SPACE_MARK}*+(?:[{letters}]+|[^{letters}{SPACE_MARK}]+)|{SPACE_MARK}+"
    )


def _piece_to_bytes(entry: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    if entry.type == _PieceType.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if entry.type == _PieceType.CONTROL
        else entry.piece.replace(SPACE_MARK, " ").encode()
    )


def _check_supported(model: ModelProto) -> None:
    trainer_spec = model.trainer_spec
    normaliser_spec = model.normalizer_spec
    unsupported_checks = {
        "is neither BPE nor unigram": trainer_spec.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "does not mark spaces as word starts": trainer_spec.treat_whitespace_as_suffix
        or not normaliser_spec.escape_whitespaces,
        "has reserved pieces": any(
            entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for entry in model.pieces
        ),
        "has pieces that span words": any(
            len(_WORD_PATTERN.findall(entry.piece)) > 1 for entry in model.pieces
        ),
    }
    if reasons := [
        reason
        for reason, is_unsupported in unsupported_checks.items()
        if is_unsupported
    ]:
        raise ValueError(f"cannot compile a model that {' and '.join(reasons)}")
