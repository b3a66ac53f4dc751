"""Test PII seed detection against reference regexes, and the matches added by bootstrapping. All data is fake."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from tallyhouse.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tallyhouse.llm.queries import personal_data_spans
from tests.llm.corpora import make_documents, collect_sorted


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def collect_detected_values(result_df):
    spans = [
        (row.text, span)
        for row in result_df.collect()
        for span in row.personal_data
        if not span.is_seed
    ]
    return {(span.kind, text[span.start : span.stop]) for text, span in spans}


def test_seeds_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0000000000001",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ]
    parts += [" ", " ", "-", "+", "7", "é", "😀", "\n", "x", "99999999999999999999"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += ["", None, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted(personal_data_spans(spark, str(tmp_path))), strict=True
    ):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        assert row[1:6] == (
            *map(len, spans),
            sha256(",".join(sum(spans, [])).encode()).hexdigest(),
        )
        assert set(sum(spans, [])) <= set(row.spans.split(","))


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "10.0.0.1 and " * 20_000,
        "x-" * 100_000 + "1",
    ]
    rows = collect_sorted(find_personal_data(make_documents(spark, texts)))
    assert [len(row.personal_data) for row in rows] == [0, 0, 1, 20_000, 0]


def test_trusted_contexts_detect_identifiers_missed_by_seed_rules(spark, tiny_tasks):
    texts = [f"Please call me on +1 (555) 010-00{n:02}." for n in range(8)]
    texts += [f"Write to person{n}@example.org" for n in range(8)]
    texts += [f"Request from 192.0.2.{n}" for n in range(8)]
    texts += [f"Your order is 555-020-00{n:02}" for n in range(8)]
    texts += [
        "Please call me on (555) 010-4242.",
        "Write to kim [at] example [dot] org",
        "Request from 2001:db8::ff00:42",
    ]
    texts += ["Please call me on version2"]
    assert collect_detected_values(
        find_personal_data(make_documents(spark, texts))
    ) == {
        ("phone", "(555) 010-4242"),
        ("email", "kim [at] example [dot] org"),
        ("ip", "2001:db8::ff00:42"),
    }


def test_confidence_propagates_to_contexts_without_seeds(spark):
    texts = [f"dial +1 555 010 00{n:02}" for n in range(30)]
    texts += [
        f"{context} 555-030-00{n:02}" for n in range(8) for context in ("dial", "fax")
    ]
    docs = make_documents(spark, [*texts, "fax 555-040-7777"])
    assert ("phone", "555-040-7777") not in collect_detected_values(
        find_personal_data(docs, max_steps=1)
    )
    assert ("phone", "555-040-7777") in collect_detected_values(
        find_personal_data(docs)
    )


def test_false_positive_is_not_reported_in_other_contexts(spark):
    texts = [f"Please call me on +1 (555) 010-00{n:02}." for n in range(8)]
    texts += [
        "Please call me on 2024-01-15",
        "The release came out on 2024-01-15 in Paris",
    ]
    *_, false_positive, unrelated = collect_sorted(
        find_personal_data(make_documents(spark, texts))
    )
    assert [span.kind for span in false_positive.personal_data] == [
        "phone"
    ] and unrelated.personal_data == []


def test_value_mostly_seen_in_untrusted_contexts_is_never_reported(spark):
    texts = [f"Please call me on +1 (555) 010-00{n:02}." for n in range(8)]
    texts += [
        f"{context} 2024-01-15"
        for context in ("Please call me on", "It was sent on", "Last updated:")
    ]
    assert not collect_detected_values(find_personal_data(make_documents(spark, texts)))


def compute_reference_bootstrap(mentions, steps=3):
    """Return the confidence that each (before, value, after) mention is a phone number; "+" marks seed values."""

    def get_patterns(before, after):
        return [
            (*before[-2:], "_"),
            (*before, "_"),
            (before[-1], "_", after[0]),
            ("_", *after),
        ]

    def score_mention(before, value, after):
        return (
            max(
                trusted_patterns.get(pattern, 0)
                for pattern in get_patterns(before, after)
            )
            if value[0].isdigit()
            else 0
        )

    edges = {
        (pattern, value)
        for before, value, after in mentions
        for pattern in get_patterns(before, after)
    }
    value_scores, trusted_patterns = {}, {}
    for _ in range(steps):
        positives, negatives = Counter(), Counter()
        for pattern, value in edges:
            value_score = 1 if value[0] == "+" else value_scores.get(value, 0)
            positives[pattern] += value_score
            negatives[pattern] += (1 - value_score) * (0.2 if value[0].isdigit() else 1)
        precisions = {
            pattern: support / (support + negatives[pattern] + 1)
            for pattern, support in positives.items()
            if support >= 3
        }
        trusted_patterns = {
            pattern: precision
            for pattern, precision in precisions.items()
            if precision >= 0.7
        }
        prev_scores, ranked = value_scores, sorted(
            (score_mention(*mention), mention[1]) for mention in mentions
        )
        value_scores = {value: confidence for confidence, value in ranked if confidence}
        if len(value_scores) == len(prev_scores):
            break
    contexts = {
        (tuple(before), value, tuple(after)) for before, value, after in mentions
    }
    margins = Counter()
    for context in contexts:
        margins[context[1]] += 1 if score_mention(*context) else -1
    return [
        (
            1
            if mention[1][0] == "+"
            else round(score_mention(*mention), 6) * (margins[mention[1]] >= 0)
        )
        for mention in mentions
    ]


def test_spans_and_confidences_match_reference_bootstrap(spark):
    rng, mentions = random.Random(2), []
    for _ in range(600):
        before, after = rng.choices(["call", "my", "fax"], k=3), rng.choices(
            ["now", "or", "soon"], k=2
        )
        templates = ["+1 555 010 0{:03}", "555-020-0{:03}", "code{:03}x"]
        (template,) = rng.choices(
            templates, [3 * before.count("call"), 2, before.count("my")]
        )
        mentions.append((before, template.format(rng.randrange(60)), after))
    texts = [" ".join([*before, value, *after]) for before, value, after in mentions]
    actual = [
        [
            (row.text[span.start : span.stop], round(span.confidence, 6))
            for span in row.personal_data
        ]
        for row in collect_sorted(find_personal_data(make_documents(spark, texts)))
    ]
    expected = compute_reference_bootstrap(mentions)
    assert actual == [
        [(value, confidence)] * bool(confidence)
        for (_, value, _), confidence in zip(mentions, expected)
    ]
    assert len(set(expected)) > 5 and expected != compute_reference_bootstrap(
        mentions, steps=1
    )


def test_ties_resolve_to_last_listed_kind(spark):
    texts = [f"please dial +1 555 010 00{n:02}" for n in range(8)] + [
        "please dial 555-030-0001"
    ]
    duplicate_kinds = [PII_KINDS[-1]._replace(name=name) for name in ("phone", "fax")]
    result_df = find_personal_data(
        make_documents(spark, texts), duplicate_kinds, min_confidence=0.4, max_steps=1
    )
    assert collect_detected_values(result_df) == {("fax", "555-030-0001")}


def test_duplicates_of_one_seed_do_not_create_a_trusted_pattern(spark):
    assert not collect_detected_values(
        find_personal_data(
            make_documents(spark, ["dial +1 555 010 0001"] * 30 + ["dial 555-030-0001"])
        )
    )


def test_redaction_replaces_overlapping_spans_once(spark):
    docs = make_documents(spark, ["😀 me@10.0.0.1, +1 555 010 0001", "nothing", None])
    assert [row.text for row in collect_sorted(redact_personal_data(docs))] == [
        "😀 [PERSONAL], [PERSONAL]",
        "nothing",
        None,
    ]
