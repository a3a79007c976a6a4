"""Detect and redact secrets, including multi-part credentials.

Strong patterns are reported on their own. Weak patterns, such as a username, host or short password,
are common in harmless text and are reported only when corroborating matches occur nearby in the same
scope (a block delimited by blank lines or ``[section]`` headers).

The proximity check is an interval join, implemented in column expressions as a sweep over each
document's sorted matches. It needs no shuffle and costs O(k log k) rather than O(k^2) for k matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import all_of, any_of, null_as_false, null_as_zero
from airside.llm.columns import (
    bind_once,
    prefix_scan,
    make_struct,
    text_or_empty,
    with_struct_fields,
)

MAX_PROXIMITY_CHARS = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER, PASSWORD, KEY, ENDPOINT = ROLES = (
    "identifier",
    "password",
    "key",
    "endpoint",
)


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one credential component, using the leftmost, non-overlapping matches of ``pattern``.

    Attributes:
        required: A validation regex. Matches that do not contain it are dropped.
        completed_by: Empty for a strong pattern. For a weak pattern, alternative sets of roles:
            nearby matches must cover every role in at least one set.
    """

    name: str
    role: str
    pattern: str
    required: str = ""
    completed_by: tuple[tuple[str, ...], ...] = ()

    @property
    def is_mere_context(self) -> bool:
        """Whether the pattern matches a non-secret that is only reported alongside a password or key."""
        secret_roles = {PASSWORD, KEY}
        return (
            bool(self.completed_by)
            and self.role not in secret_roles
            and all(map(secret_roles.intersection, self.completed_by))
        )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64_CHAR = "[A-Za-z0-9+/]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        PASSWORD,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        required=r"""^[^:=]*[:=][\x20"']*+.{8}""",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", KEY, "[0-9a-f]{32,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "password",
        PASSWORD,
        rf"""(?i)p(?<![a-z]p)(?:wd|ass(?:word|wd|phrase)?){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
        completed_by=((IDENTIFIER,), (ENDPOINT,)),
    ),
    CredentialPattern(
        "login", PASSWORD, r"://[^\s:/@]++:[^\s/@]++@", completed_by=((ENDPOINT,),)
    ),
    CredentialPattern(
        "key",
        KEY,
        rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{40}}(?!{_BASE64_CHAR})",
        required="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
        completed_by=((IDENTIFIER,),),
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user|login|client|account|access_?key)(?:_?name|_?id)?{_ASSIGNMENT_PATTERN}[\w.@-]+",
        completed_by=((PASSWORD,), (KEY,)),
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}://[^\s/"'<>]+|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/@-]+)""",
        completed_by=((PASSWORD,), (IDENTIFIER, KEY)),
    ),
)
DEFAULT_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS)

_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,64}\]\r?\n)"
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = DEFAULT_PATTERNS,
    reach: int = MAX_PROXIMITY_CHARS,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by position in ``patterns``. Spans of different kinds may overlap.
    Two matches are nearby if at most ``reach`` characters separate them. Null or empty text has no
    spans. Every row, including duplicates, is scanned independently and in full. Empty input returns
    no rows, and an existing ``secrets`` column is overwritten.
    """
    return with_struct_fields(
        docs, make_struct(secrets=_detect_secrets(text_or_empty(), patterns, reach))
    )


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = DEFAULT_PATTERNS,
    reach: int = MAX_PROXIMITY_CHARS,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with a placeholder, merging overlapping spans.

    All rows are kept and only ``text`` is modified. Texts without secrets, including null and empty ones, are
    unchanged. Texts are scanned in full, duplicate rows get identical results, and empty input returns no rows.
    """

    def redact(spans: Column) -> Column:
        inputs = make_struct(
            characters=F.split("text", ""),
            reached=prefix_scan(spans["end"], F.greatest),
        )
        redacted_text = bind_once(
            inputs,
            lambda bound: _redact_spans(
                spans, bound["characters"], bound["reached"], placeholder
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))

    return with_struct_fields(
        docs,
        make_struct(
            text=bind_once(_detect_secrets(text_or_empty(), patterns, reach), redact)
        ),
    )


def _detect_secrets(
    text: Column, patterns: Sequence[CredentialPattern], reach: int
) -> Column:
    """Return the secret spans. Only the few texts with a candidate are scanned for usernames, hosts and scopes."""
    candidate_matches = [
        _find_matches(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
        if not pattern.is_mere_context
    ]
    context_matches = [
        _find_matches(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
        if pattern.is_mere_context
    ]

    def resolve_candidates(candidates: Column) -> Column:
        matches = F.sort_array(
            F.concat(
                candidates,
                *context_matches,
                _find_matches(text, _SCOPE_BREAK, len(patterns)),
            )
        )
        return F.when(
            F.size(candidates) > 0,
            bind_once(
                matches,
                lambda bound: _filter_reportable_matches(bound, patterns, reach),
            ),
        ).otherwise(candidates)

    reportable_matches = bind_once(F.concat(*candidate_matches), resolve_candidates)
    return F.transform(
        reportable_matches,
        lambda match: make_struct(
            kind=match["kind"], start=match["start"], end=match["end"]
        ),
    )


def _find_matches(text: Column, pattern: CredentialPattern, rank: int) -> Column:
    """Return the pattern's matches, with offsets derived from the cumulative match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        metadata = {
            "rank": F.lit(rank),
            "kind": F.lit(pattern.name),
            "role": F.lit(pattern.role),
        }
        return F.when(
            match.rlike(pattern.required),
            make_struct(start=end - F.length(match), **metadata, end=end),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, prefix_scan(offset_deltas, add), to_span),
            lambda span: span.isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern.pattern), 0), locate_matches
    )


def _filter_reportable_matches(
    matches: Column, patterns: Sequence[CredentialPattern], reach: int
) -> Column:
    """Filter sorted matches to the strong ones and the corroborated weak ones not contained in a strong match."""

    def is_strong(match: Column) -> Column:
        return match["kind"].isin(
            [pattern.name for pattern in patterns if not pattern.completed_by]
        )

    def filter_matches(lookups: Column) -> Column:
        def is_reportable(match: Column, index: Column) -> Column:
            is_corroborated = any_of(
                (match["kind"] == pattern.name)
                & all_of(F.get(lookups["near"][role], index) for role in roles)
                for pattern in patterns
                for roles in pattern.completed_by
            )
            return is_strong(match) | (
                is_corroborated
                & (null_as_zero(F.get(lookups["strong_until"], index)) < match["end"])
            )

        return F.filter(matches, is_reportable)

    def flag_nearby_roles(intervals: Column) -> Column:
        return make_struct(
            **{role: _has_neighbour(intervals, role, reach) for role in ROLES}
        )

    max_strong_ends = prefix_scan(
        F.transform(matches, lambda match: F.when(is_strong(match), match["end"])),
        F.greatest,
    )
    return bind_once(
        make_struct(
            near=bind_once(_scoped_intervals(matches, reach), flag_nearby_roles),
            strong_until=max_strong_ends,
        ),
        filter_matches,
    )


def _scoped_intervals(matches: Column, reach: int) -> Column:
    """Return the match intervals, shifted so that different scopes are more than ``reach`` apart."""

    def shift_interval(match: Column, offset: Column) -> Column:
        return make_struct(
            role=match["role"], start=match["start"] + offset, end=match["end"] + offset
        )

    offset_deltas = F.transform(
        matches,
        lambda match: F.when(match["role"] == _SCOPE_BREAK.role, reach + 1).otherwise(
            0
        ),
    )
    return F.zip_with(
        matches, prefix_scan(offset_deltas.cast("array<long>"), add), shift_interval
    )


def _has_neighbour(intervals: Column, role: str, reach: int) -> Column:
    """Flag each interval whose previous or next match with ``role`` is within ``reach`` (an interval semi-join)."""

    def get_role_offsets(field: str) -> Column:
        return F.transform(
            intervals,
            lambda interval: F.when(interval["role"] == role, interval[field]),
        )

    latest_ends = prefix_scan(get_role_offsets("end"), F.greatest)
    next_starts = F.reverse(prefix_scan(F.reverse(get_role_offsets("start")), F.least))
    gaps_before = F.zip_with(
        intervals, latest_ends, lambda interval, end: interval["start"] - end
    )
    gaps_after = F.zip_with(
        intervals, next_starts, lambda interval, start: start - interval["end"]
    )
    return F.zip_with(
        gaps_before,
        gaps_after,
        lambda before, after: null_as_false(F.least(before, after) <= reach),
    )


def _redact_spans(
    spans: Column, characters: Column, max_ends: Column, placeholder: str
) -> Column:
    """Rebuild the text with spans replaced by ``placeholder``. ``max_ends`` is the running maximum of span ends."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def build_segment(span: Column, index: Column) -> Column:
        prev_end = null_as_zero(F.get(max_ends, index - 1))
        return F.when(
            span["start"] >= prev_end,
            F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
        )

    return F.concat(
        F.array_join(F.transform(spans, build_segment), ""),
        slice_text(F.array_max(max_ends), F.size(characters)),
    )
