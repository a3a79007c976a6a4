"""Test secret detection against brute force, including low-confidence matches. All credentials here are fake."""

import hashlib
import random
import re

from airside.llm.credentials import DEFAULT_PATTERNS, find_secrets, redact_secrets
from airside.llm.jobs import run_secret_scan
from airside.sources.tables import export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    get_physical_plan,
    make_documents,
)
from tests.support.tables import assert_same_rows, collect_dicts

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/1" * 5
FAKE_HEX_TOKEN = "0123abcd" * 4
FRAGMENTS = [
    *(
        "Token",
        "api_key",
        "PASSWD",
        "secret",
        " = ",
        ":",
        '"',
        "'",
        "short",
        "made.up-value",
        "AKIA",
        "😀",
        "é",
        " ",
    ),
    *(
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[1:],
        " user=someone ",
        " pwd: abc! ",
        " host=db.example ",
        "\n",
        "\n\n",
        "." * 25,
    ),
]


def generate_fuzz_texts() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(300)]


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text: str, reach: int) -> list[dict]:
    candidates = [
        (rule, *match.span(), len(re.findall(r"\n *(?=\n)", text[: match.start()])))
        for rule in DEFAULT_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.required, match[0])
    ]
    spans = []
    for rule, start, end, scope in sorted(
        candidates, key=lambda candidate: candidate[1]
    ):
        nearby_roles = {
            other.role
            for other, other_start, other_end, other_scope in candidates
            if other_scope == scope
            and max(other_start - end, start - other_end) <= reach
        }
        is_contained = any(
            not other.completed_by and other_start <= start and end <= other_end
            for other, other_start, other_end, _ in candidates
        )
        if not rule.completed_by or (
            not is_contained
            and any(nearby_roles.issuperset(roles) for roles in rule.completed_by)
        ):
            spans.append({"kind": rule.name, "start": start, "end": end})
    return spans


def test_high_confidence_spans_are_counted_and_hashed(spark, tmp_path):
    corpus = generate_fuzz_texts()
    export_table(make_documents(spark, *corpus), str(tmp_path), "documents")
    for row in collect_dicts(run_secret_scan(spark, str(tmp_path))):
        expected_spans = [
            ":".join(map(str, span))
            for span in find_high_confidence_spans(corpus[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == "".join(expected_spans).count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_find_secrets_matches_brute_force(spark):
    for row in collect_dicts(
        find_secrets(make_documents(spark, *generate_fuzz_texts()), reach=30)
    ):
        assert row["secrets"] == brute_force_spans(row["text"], reach=30)


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    expected = {
        "user=someone at host=db.example": [],
        "pwd=abc!": [],
        f"see https://files.example and {FAKE_SECRET_KEY}": [],
        f"commit {FAKE_HEX_TOKEN} at https://code.example": ["hex"],
        "db_user=someone\ndb_pass=abc!": ["user", "password"],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}\nhttps://store.example": [
            "access",
            "key",
            "endpoint",
        ],
        "postgres://someone:abc@db.example/shop": ["endpoint", "login"],
        "user=someone password=made.up-value": ["user", "assign"],
        "user=someone\n \npwd=abc!": [],
        "user=someone\n[other]\npwd=abc!": [],
        "user=someone" + " " * 200 + "pwd=abc!": ["user", "password"],
        "user=someone" + " " * 201 + "pwd=abc!": [],
    }
    rows = collect_dicts(find_secrets(make_documents(spark, *expected)))
    assert {
        row["text"]: [span["kind"] for span in row["secrets"]] for row in rows
    } == expected


def test_redaction_preserves_surrounding_text(spark):
    expected = {
        f'😀 token = "{FAKE_HEX_TOKEN}" and é {FAKE_ACCESS_KEY_ID}': '😀 [REDACTED]" and é [REDACTED]',
        "at postgres://someone:abc@db.example/shop": "at [REDACTED]/shop",
        f"{FAKE_HEX_TOKEN} x\n" * 5000: "[REDACTED] x\n" * 5000,
        "nothing here": "nothing here",
    }
    assert [
        row["text"]
        for row in collect_dicts(redact_secrets(make_documents(spark, *expected)))
    ] == list(expected.values())


def test_edge_case_rows_pass_through_unchanged_without_shuffle(odd_docs, no_docs):
    redacted = redact_secrets(odd_docs)
    assert_no_python_udfs(redacted)
    assert "Exchange" not in get_physical_plan(redacted)
    assert_same_rows(collect_dicts(redacted), collect_dicts(odd_docs))

    rows = collect_dicts(find_secrets(odd_docs))
    assert_colliding_columns_preserved(rows)
    assert all(row["secrets"] == [] for row in rows)
    assert collect_dicts(find_secrets(no_docs)) == []
