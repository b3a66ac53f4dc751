"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_contamination
from tests.helpers import make_df, values
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    plain_words,
    generate_text,
    stored,
)


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_contamination(texts, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for words in map(plain_words, texts):
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in ngram_index
        ]
        matched_ids = {
            item
            for start, stop in spans
            for item in ngram_index[tuple(words[start:stop])]
        }
        yield len(words), len(
            {position for span in spans for position in range(*span)}
        ), sorted(matched_ids)


def test_dense_overlaps_and_short_items_match_brute_force(spark, tiny_tasks):
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "É"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    texts = [random_text(rng.randrange(60)) for _ in range(80)] + [
        None,
        "",
        "?!",
        "lonely word",
        "a " * 500,
    ]
    items = list(
        enumerate(
            [
                *(random_text(n) for n in (2, 3, 4, 5, 6, 9, 30)),
                "Lonely!",
                "a a a a a a",
                None,
                "...",
            ]
        )
    )
    rows = collect_sorted(
        find_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, items + items[:3]),
            window_words=5,
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        brute_force_contamination(texts, items, 5)
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)


def test_overlap_shorter_than_window_is_not_flagged(spark):
    item_words = generate_text(1, 30).split()
    docs = make_documents(
        spark,
        [
            " ".join(item_words[5:14]),
            " ".join(["x", *item_words[5:15], "y"]).upper(),
            " ".join(item_words[::-1]),
        ],
    )
    items = make_benchmark(spark, [(7, " ".join(item_words))])
    assert [
        row.hit_spans for row in collect_sorted(find_contamination(docs, items))
    ] == [[], [(1, 11)], []]
    assert values(drop_contaminated(docs, items), "doc_id") == [0, 2]


def test_lower_containment_threshold_tolerates_one_edit_at_any_position(spark):
    item_words = generate_text(2, 10).split()
    one_edit_texts = [
        " ".join([*item_words[:i], "x", *item_words[i + 1 :]]) for i in range(10)
    ]
    two_edit_text = " ".join(
        [*item_words[:3], "x", *item_words[4:7], "y", *item_words[8:]]
    )
    docs = make_documents(spark, [*one_edit_texts, two_edit_text])
    items = make_benchmark(spark, [(1, " ".join(item_words))])
    rows = collect_sorted(find_contamination(docs, items, containment=5 / 8))
    assert [row.contaminated for row in rows] == [True] * 10 + [False]


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = make_documents(spark, ["some words here"])
    assert values(
        find_contamination(docs, make_benchmark(spark, [])), "n_words", "contaminated"
    ) == [(3, False)]
    assert values(
        find_contamination(docs, make_benchmark(spark, [(None, "words")])),
        "n_hit",
        "item_ids",
    ) == [(1, [])]


def test_report_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    items = [(row["item_id"], row["text"]) for row in stored(sample_dir, "benchmark")]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(texts, items)
    ]
    assert [
        row[1:] for row in collect_sorted(benchmark_contamination(spark, sample_dir))
    ] == expected
