"""Heuristic quality filters: threshold rules compiled into a single row-level expression.

Requires no shuffle or UDF, and runs in O(n log n) for a text of n words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.llm.columns import (
    WORD_PATTERN,
    bind_once,
    make_struct,
    text_or_empty,
    with_struct_fields,
    words,
)

REPEAT_WINDOW_WORDS = 5

# The most common function words in each language that the default rules target.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
}
ALL_STOP_WORDS = tuple(
    sorted({word for word_list in STOP_WORDS.values() for word in word_list.split()})
)

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Maps each ratio to its (numerator, denominator).
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a metric from ``COUNT_METRICS`` or ``RATIO_METRICS`` to be within inclusive bounds.

    Attributes:
        from_words: The minimum word count for the rule to apply. Shorter texts pass, because their
            ratios are unreliable.
    """

    name: str
    metric: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.metric not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(f"rule {self.name} names the unknown metric {self.metric}")


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "repeat_word_ratio", most=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=2.5, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.04, from_words=50),
    QualityRule("few_letters", "letter_ratio", least=0.6, from_words=50),
    QualityRule("shouting", "capital_ratio", most=0.4),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.3),
    QualityRule("mostly_bullets", "bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("trailing_ellipses", "ellipsis_line_ratio", most=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_METRICS``, the ``RATIO_METRICS``, ``failed_rules`` (rule names) and ``kept`` (no rule failed).

    Lines without words are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by 5-grams that occur more than once, including their first occurrence.
    A null or empty text has counts of 0, and a ratio is 0 when its denominator is 0. Each row is
    evaluated independently on its full text, so duplicate rows get the same result. Empty input produces
    empty output, and existing columns with any of these names are overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_METRICS}
        metrics |= {
            name: null_as_zero(F.try_divide(counts[num], counts[denom]))
            for name, (num, denom) in RATIO_METRICS.items()
        }
        violations = F.array(
            *(F.when(_violates_rule(rule, metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.filter(violations, lambda name: name.isNotNull())
        return make_struct(
            **metrics, failed_rules=failed_rules, kept=F.size(failed_rules) == 0
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_doc = make_struct(text=text, words=words(text), lines=lines)
    return with_struct_fields(
        docs,
        bind_once(
            bind_once(parsed_doc, lambda doc: _compute_counts(doc, stop_words)),
            evaluate_rules,
        ),
    )


def _violates_rule(rule: QualityRule, metrics: dict[str, Column]) -> Column:
    return (metrics["n_words"] >= rule.from_words) & ~metrics[rule.metric].between(
        rule.least, rule.most
    )


def _compute_counts(parsed_doc: Column, stop_words: Sequence[str]) -> Column:
    text = parsed_doc["text"]
    all_words = parsed_doc["words"]
    lines = parsed_doc["lines"]

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_stop_words": F.size(
            F.filter(all_words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_letters": count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+\z"),
    }
    return make_struct(**{name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Skips the sort when all n-gram hashes are distinct."""
    ngram_size = REPEAT_WINDOW_WORDS
    n_ngrams = F.size(all_words) - ngram_size + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_word_counts = F.transform(
            dup_starts,
            lambda start, index: F.least(
                start - F.get(dup_starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: make_struct(
            window=F.concat_ws(" ", *get_ngram(start)), start=start
        ),
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind_once(
                bind_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
