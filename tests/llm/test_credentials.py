"""Tests for credential detection and redaction. All keys, passwords and hosts are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tallyhouse.llm.credentials import find_credentials, redact_credentials
from tallyhouse.llm.queries import credential_spans
from tests.llm.corpora import make_documents, collect_sorted

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUpKey/0123456789+forTestsOnlyXYZabcd"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def extract_credentials(spark, texts, **options):
    rows = collect_sorted(find_credentials(make_documents(spark, texts), **options))
    return [
        [(span.kind, row.text[span.start : span.stop]) for span in row.credentials]
        for row in rows
    ]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "abc",
        "0123456789ab",
        "AKIA",
    ]
    fragments += ["ABCDEFGH", "😀", "\n\n", "token=", "f" * 23]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(300)
    ] + ["", None, "a" * 300_000]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted(credential_spans(spark, str(tmp_path))), strict=True
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in spans]
        expected_counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert row[1:5] == (
            *expected_counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_low_confidence_spans_require_nearby_complementary_match(spark):
    cases = {
        f"id {ACCESS_ID}\n{RANDOM_KEY}": [
            ("access", ACCESS_ID),
            ("random", RANDOM_KEY),
        ],
        "user=kim pwd=h4x host=db.example.org": [
            ("account", "user=kim"),
            ("passphrase", "pwd=h4x"),
            ("endpoint", "host=db.example.org"),
        ],
        "db://kim:h4x!@db.example.org:5432/shop": [
            ("account", "kim"),
            ("passphrase", "h4x!"),
            ("endpoint", "db.example.org:5432"),
        ],
        "login: kim\npassword: longenough": [
            ("account", "login: kim"),
            ("assign", "password: longenough"),
        ],
        RANDOM_KEY: [],
        "pwd=h4x pin=1234": [],
        "user=kim at https://example.org/": [],
        "user=kim\n\npwd=h4x": [],
        "[one]\nuser=kim\n[two]\npwd=h4x": [],
    }
    assert extract_credentials(spark, cases) == list(cases.values())


def test_interval_join_matches_brute_force_at_any_distance(spark, tiny_tasks):
    rng, max_distance = random.Random(9), 12
    fragments = [
        " user=k",
        " pwd=abc",
        " pwd=" + "x" * 40,
        " ",
        "    ",
        " " * 9,
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(60)]

    def brute_force_credentials(text):
        matches = list(re.finditer(r"(user|pwd)=\w+", text))
        for match in matches:
            gaps = [
                text[min(match.end(), m.end()) : max(match.start(), m.start())]
                for m in matches
                if m[1] != match[1]
            ]
            if any(len(gap) <= max_distance and "\n\n" not in gap for gap in gaps):
                yield "account" if match[1] == "user" else "passphrase", match[0]

    assert extract_credentials(spark, texts, reach=max_distance) == [
        list(brute_force_credentials(text)) for text in texts
    ]


def test_redaction_removes_all_detected_credentials(spark):
    docs = make_documents(
        spark,
        [f'é token = "{"ab12" * 10}" end', "clean", None, "token=abcdefg " * 20_000],
    )
    redacted = redact_credentials(docs)
    assert [row.text for row in collect_sorted(redacted)] == [
        'é [SECRET]" end',
        "clean",
        None,
        "[SECRET] " * 20_000,
    ]
    assert find_credentials(redacted).filter("size(credentials) > 0").isEmpty()
