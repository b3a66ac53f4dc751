"""Test the inverted index against its source texts and top-k results against brute-force scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.corpus import checkpoint
from tallyhouse.llm.lexical_index import build_index
from tallyhouse.llm.lexical_search import IndexSegment, TopKCollector, search
from tests.helpers import make_df
from tests.llm.corpora import make_documents, plain_words, generate_text

DOCUMENTS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def brute_force_search(docs, items, top=10, length_percent=75, saturation_tenths=8):
    bags = [
        (doc_id, bag) for doc_id, text in docs if (bag := Counter(plain_words(text)))
    ]
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def score_term(bag, term):
        length_norm = (
            100 - length_percent + length_percent * bag.total() * len(bags) // n_terms
        )
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
        )
        return idf * (
            10**9 * bag[term] // (1000 * bag[term] + saturation_tenths * length_norm)
        )

    results = Counter()
    for item_id, text in set(items):
        scored = [
            (
                doc_id,
                sum(score_term(bag, term) for term in plain_words(text) if term in bag),
            )
            for doc_id, bag in bags
        ]
        ranked = sorted(
            (hit for hit in scored if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        results.update(
            (item_id, rank, *hit) for rank, hit in enumerate(ranked[:top], 1)
        )
    return results


@pytest.mark.parametrize(
    ("segment_bytes", "block_items", "top", "length_percent", "saturation_tenths"),
    [(1 << 22, 1000, 10, 75, 8), (700, 7, 3, 100, 12), (3000, 20, 1, 0, 8)],
)
def test_top_k_results_match_brute_force(
    spark, segment_bytes, block_items, top, length_percent, saturation_tenths
):
    rng = random.Random(top)

    def generate_skewed_text(length):
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(length))

    texts = [
        generate_skewed_text(rng.choice([1, 3, 8, 8, 20, 90])) for _ in range(400)
    ] + ["w1 w7 w7 w30"] * 200
    docs = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    items = [
        (item_id, generate_skewed_text(rng.randrange(1, 12))) for item_id in range(40)
    ] + [(40, "w7 w30")]
    index = checkpoint(
        build_index(
            make_df(spark, DOCUMENTS, docs).repartition(3),
            length_percent,
            segment_bytes,
        )
    )
    result_df = search(
        index, make_df(spark, ITEMS, items), top, saturation_tenths, block_items
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        docs, items, top, length_percent, saturation_tenths
    )


def test_handles_edge_case_documents_and_queries(spark):
    docs = [
        (1, "Éa éA, A_b\0c"),
        (1, "Éa éA, A_b\0c"),
        (1, "a"),
        (None, "a"),
        (-(2**63), "a"),
        (2, None),
        (3, ""),
    ]
    docs += [
        (4, "?!"),
        (5, f"{generate_text(1, 200_000)} needle"),
        (6, "x" * 300_000),
        (7, "İ😀 [a]"),
    ]
    items = [
        (1, "A a ÉA"),
        (1, "A a ÉA"),
        (1, "c"),
        (None, "NEEDLE"),
        (2, None),
        (3, ""),
        (4, "unheard"),
        (5, "İ😀"),
    ]
    items += [(6, "x" * 300_000)]
    conflicting_columns = [
        f"'mine' AS {name}"
        for name in ("id", "n", "m", "term", "query", "score", "rank", "position")
    ]
    corpus_df = make_df(spark, DOCUMENTS, docs).selectExpr("*", *conflicting_columns)
    queries_df = make_df(spark, ITEMS, items).selectExpr("*", *conflicting_columns)
    index = checkpoint(build_index(corpus_df))
    assert Counter(
        map(tuple, search(index, queries_df).collect())
    ) == brute_force_search(docs, items)
    assert search(index, queries_df.limit(0)).collect() == []
    for no_terms_df in (corpus_df.limit(0), corpus_df.filter("doc_id IN (2, 3, 4)")):
        assert search(checkpoint(build_index(no_terms_df)), queries_df).collect() == []


def test_postings_are_sorted_by_stratum_and_descending_term_frequency(spark):
    docs = make_documents(spark, ["a b", "a a", "a b b b b b", "B A", None]).coalesce(1)
    rows = {row.term: row for row in build_index(docs).collect()}
    doc_ids = rows[""].doc_ids
    runs = {
        term: [
            (length_norm, tf, sorted(doc_ids[i] for i in postings))
            for length_norm, tf, postings in row.runs
        ]
        for term, row in rows.items()
    }
    assert runs == {
        "a": [(75, 2, [1]), (75, 1, [0, 3]), (175, 1, [2])],
        "b": [(75, 1, [0, 3]), (175, 5, [2])],
        "": [],
    }
    assert {term: row.n_documents for term, row in rows.items()} == {
        "a": 4,
        "b": 3,
        "": 4,
    }


def test_prunes_strata_that_cannot_reach_top_k(spark):
    docs = make_documents(
        spark, ["needle" + " hay" * length for length in range(50)]
    ).coalesce(1)
    rows = build_index(docs).filter("term <> 'hay'").toArrow().sort_by("term")
    collector = TopKCollector(3)
    assert (
        IndexSegment(rows, saturation_tenths=8).search(
            np.array([1]), np.array([5]), collector
        )
        == 3
    )
    assert sorted(doc_id for doc_id, _ in collector) == [0, 1, 2]
