"""Test source mixing: per-source word targets and truncation at each source's budget."""

from collections import Counter
from itertools import cycle

import pytest

from airside.llm.jobs import run_source_mix
from airside.llm.mixing import (
    MixRecipe,
    allocate_words,
    mix_sources,
    with_size_and_shuffle_key,
)
from airside.sources.tables import export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_dicts

SKEWED_ROWS = [
    (n, generate_text(n, 5 + n % 40), None, "hot" if n % 3 else f"s{n % 21}", None)
    for n in range(300)
]


def compute_redistributed_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        remaining, total_weight = 1.5 * sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        shares = {
            source: remaining * weight / total_weight
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def totals(rows: list[dict], column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += row[column]
    return sums


def test_allocates_words_in_shuffle_key_order_up_to_source_budget(spark):
    allocated = allocate_words(with_size_and_shuffle_key(documents(spark, SKEWED_ROWS)))
    assert_no_python_udfs(allocated)
    rows = sorted(collect_dicts(allocated), key=lambda row: row["shuffle_key"])
    targets = compute_redistributed_targets(totals(rows, "size"))
    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    words_by_doc = Counter()
    for row in rows * 2:
        n_words = min(row["size"], remaining[row["source"]])
        words_by_doc[row["doc_id"]] += n_words
        remaining[row["source"]] -= n_words
    assert {row["doc_id"]: row["taken"] for row in rows} == words_by_doc
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)


def test_job_reports_mixed_word_counts_and_mix_avoids_shuffling_text(spark, tmp_path):
    export_table(documents(spark, SKEWED_ROWS), str(tmp_path), "documents")
    mixed = mix_sources(documents(spark, SKEWED_ROWS))
    words_by_doc = Counter()
    assert_no_python_udfs(mixed)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed)
    for row in collect_dicts(mixed):
        words_by_doc[row["doc_id"]] += len(split_words(row["text"]))

    expected = [
        {"doc_id": row[0], "size": len(split_words(row[1])), "source": row[3]}
        for row in SKEWED_ROWS
    ]
    source_sizes = totals(expected, "size")
    targets = compute_redistributed_targets(source_sizes)
    for row in expected:
        source = row.pop("source")
        row.update(
            source_size=source_sizes[source],
            target=targets[source],
            taken=words_by_doc[row["doc_id"]],
            source=source,
        )
    assert_same_rows(collect_dicts(run_source_mix(spark, str(tmp_path))), expected)


def test_truncation_is_deterministic_for_rows_with_same_id_and_text(
    spark, splitting_spark
):
    rows = [(1, "a b c d ", f"lang {n % 20}", "web", None) for n in range(25)]
    baseline = collect_dicts(mix_sources(documents(spark, rows)))
    copy_counts = Counter((row["epoch"], row["text"]) for row in baseline)
    assert copy_counts == {(0, "a b c d "): 25, (1, "a b c d "): 12, (1, "a b"): 1}
    assert_same_rows(
        collect_dicts(
            mix_sources(documents(splitting_spark, rows[::-1]).repartition(3))
        ),
        baseline,
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, splitting_spark):
    baseline = collect_dicts(mix_sources(documents(spark, SKEWED_ROWS)))
    assert_same_rows(
        collect_dicts(
            mix_sources(documents(splitting_spark, SKEWED_ROWS[::-1]).repartition(5))
        ),
        baseline,
    )
    reseeded = collect_dicts(mix_sources(documents(spark, SKEWED_ROWS), seed=1))
    assert Counter(row["doc_id"] for row in reseeded) != Counter(
        row["doc_id"] for row in baseline
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "a b c d e", None, source, None)
        for n, source in enumerate(["x", "x", "y", "y", None, None])
    ]
    mixed = collect_dicts(
        mix_sources(
            documents(spark, rows),
            MixRecipe({"x": 9, None: 1}, size_factor=1.1, max_epochs=2),
        )
    )
    assert totals(
        [row | {"size": len(split_words(row["text"]))} for row in mixed], "size"
    ) == {"x": 20, None: 13}
    assert sorted(row["text"] for row in mixed if row["source"] is None) == [
        "a b c",
        "a b c d e",
        "a b c d e",
    ]


def test_edge_case_rows_fill_budgets_exactly(odd_docs):
    sizes = totals(
        [
            {"source": row[3], "size": len(split_words(row[1]))}
            for row in make_edge_case_rows()
        ],
        "size",
    )
    budgets = Counter(
        {
            source: int(target + 0.5)
            for source, target in compute_redistributed_targets(sizes).items()
        }
    )
    allocated = collect_dicts(allocate_words(with_size_and_shuffle_key(odd_docs)))
    assert len(allocated) == len(make_edge_case_rows())
    assert totals(allocated, "taken") == budgets
    assert all(
        0 <= row["taken"] <= 2 * row["size"]
        and row["source_size"] == sizes[row["source"]]
        for row in allocated
    )

    mixed = collect_dicts(mix_sources(odd_docs))
    assert_colliding_columns_preserved(mixed, "epoch")
    assert (
        totals([row | {"size": len(split_words(row["text"]))} for row in mixed], "size")
        == budgets
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_dicts(mix_sources(no_docs)) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixRecipe(weights=(1, -1))
