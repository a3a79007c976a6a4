"""SentencePiece normalisation as a sequential transducer: rewrites characters, then collapses and escapes spaces."""

from collections.abc import Iterator

from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARK = "▁"


class Normaliser:
    """Applies a model's normalisation rules by longest match. The states are the prefixes of the rule inputs."""

    def __init__(self, model: ModelProto) -> None:
        spec = model.normalizer_spec
        sp_normalizer = SentencePieceNormalizer(model_proto=model.SerializeToString())
        self._outputs = (
            dict(sp_normalizer.decompile()) if spec.precompiled_charsmap else {}
        )
        self._states = {
            source[:length]
            for source in self._outputs
            for length in range(1, len(source) + 1)
        }
        self._final_characters = {source[-1] for source in self._outputs}
        self._squeezes_spaces = spec.remove_extra_whitespaces
        self._adds_prefix = spec.add_dummy_prefix

    @property
    def owns_leading_space(self) -> bool:
        """Whether a leading space mark in the output is not part of the original text, so decoding should strip it."""
        return self._adds_prefix or self._squeezes_spaces

    def apply(self, text: str) -> str:
        """Normalise the text for vocabulary lookup."""
        normalised = text
        if self._outputs and not self._final_characters.isdisjoint(text):
            normalised = "".join(self._rewrite(text))
        if self._squeezes_spaces:
            text = normalised = " ".join(filter(None, normalised.split(" "))).rstrip(
                f" {SPACE_MARK}"
            )
        return (f" {normalised}" if text and self._adds_prefix else normalised).replace(
            " ", SPACE_MARK
        )

    def _rewrite(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            match_end = scan_end = start + 1
            while scan_end <= len(text) and text[start:scan_end] in self._states:
                match_end = (
                    scan_end if text[start:scan_end] in self._outputs else match_end
                )
                scan_end += 1
            yield self._outputs.get(text[start:match_end], text[start])
            start = match_end
