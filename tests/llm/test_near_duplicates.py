"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.batches import map_groups
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.prefixes import assign_prefix_buckets
from tallyhouse.llm.queries import text_near_duplicates
from tallyhouse.llm.sketches import (
    Sketcher,
    pairwise_hamming_distances,
    build_shingle_set,
)
from tests.helpers import make_df, values
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    generate_text,
    compute_component_labels,
    stored,
)


def brute_force_near_duplicates(texts, width):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = compute_component_labels(len(texts), edges)
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def collect_results(result_df):
    return [
        (row.n_shingles, row.component_id, row.kept)
        for row in collect_sorted(result_df)
    ]


@pytest.mark.parametrize(("width", "block_size"), [(2, 8), (5, 256)])
def test_borderline_clusters_and_transitive_chains_match_brute_force(
    spark, tiny_tasks, width, block_size
):
    rng, texts = random.Random(13), []
    for cluster, size in enumerate([150, 40, 5, 2, 2]):
        for _ in range(size):
            words = generate_text(cluster, 30 * width).split()
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    chain_words = generate_text(99, 500).split()
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 400, 9)]
    texts += [
        None,
        "",
        " \t",
        "",
        "Word",
        "word\n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a a a a a a a",
        "a a a a a a",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents(spark, texts), shingle_words=width, block_size=block_size
    )
    assert collect_results(result_df) == brute_force_near_duplicates(texts, width)


def generate_templated_texts(count, n_unique_words=12):
    return [
        f"{generate_text(0, 60)} {generate_text(seed, n_unique_words, vocabulary=10**6)}"
        for seed in range(1, count + 1)
    ]


def test_near_duplicates_among_templated_pages_match_brute_force(spark):
    texts = generate_templated_texts(300)
    texts += [f"{text.rpartition(' ')[0]} edited" for text in texts[:20]]
    texts += [
        f"{generate_text(0, 60)} {generate_text(-seed, seed % 9 + 5)}"
        for seed in range(1000, 1030)
    ]
    random.Random(5).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents(spark, texts), shingle_words=2, block_size=4
    )
    assert collect_results(result_df) == brute_force_near_duplicates(texts, 2)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts[-1] += df.count()
        return map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    for count in (1000, 2000):
        row_counts.append(0)
        result_df = find_near_duplicates(
            make_documents(spark, generate_templated_texts(count)),
            shingle_words=2,
            block_size=16,
        )
        assert result_df.filter("kept").count() == count
    assert row_counts[1] <= 2.1 * row_counts[0] and row_counts[1] < 10 * 2000


def test_every_similar_pair_shares_a_prefix_bucket_where_one_is_core(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randrange(1, 15))).encode()
        for _ in range(150)
    ]
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text binary")
    buckets_by_node = [{} for _ in texts]
    for bucket, node, is_core in assign_prefix_buckets(
        nodes, Sketcher(1, 1, 1), Fraction(4, 5)
    ).collect():
        buckets_by_node[node][bucket] = is_core
    pairs = combinations(
        zip((build_shingle_set(text, 1) for text in texts), buckets_by_node), 2
    )
    similar_pairs = [
        (left, right)
        for (a, left), (b, right) in pairs
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert similar_pairs and all(
        any(left[key] or right[key] for key in left.keys() & right.keys())
        for left, right in similar_pairs
    )


def test_jaccard_threshold_is_inclusive(spark):
    words_a = generate_text(1, 101).split()
    words_b = generate_text(2, 101).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:81], words_b, words_b[:80])
    ]
    result_df = find_near_duplicates(make_documents(spark, texts), shingle_words=2)
    assert collect_results(result_df) == [
        (100, 0, True),
        (80, 0, False),
        (100, 2, True),
        (79, 3, True),
    ]


def test_odd_sketches_estimate_high_similarities_accurately():
    sketcher, distances = Sketcher(1, 40, 6), {}
    for n_shared in (100, 160, 190):
        word_lists = ([f"{trial}x{n}" for n in range(200)] for trial in range(200))
        sketches = (
            [
                sketcher.describe(" ".join(tokens).encode())[3]
                for tokens in (words, words[:n_shared])
            ]
            for words in word_lists
        )
        distances[n_shared / 200] = np.array(
            [pairwise_hamming_distances(pair)[0, 1] for pair in sketches]
        )
    for similarity in (0.8, 0.95):
        estimates = 1 + sketcher.bits / (4 * sketcher.samples) * np.log(
            1 - 2 * distances[similarity] / sketcher.bits
        )
        assert (
            estimates.mean() == pytest.approx(similarity, abs=0.01)
            and estimates.std() < 0.04
        )
    assert (
        distances[0.8].max()
        < sketcher.most_odd_bits(0.8)
        < np.percentile(distances[0.5], 10)
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (7, f"{text} more", "c"),
        (None, text, "d"),
        (8, generate_text(4, 50), "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, kept string", rows)
    )
    assert values(deduplicated_df, "doc_id", "kept") == [(5, "a"), (8, "e")]


def test_exact_duplicates_are_collapsed_before_comparison(spark, monkeypatch):
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    rows = [*[(1, generate_text(3, 200))] * 500, (2, f"{generate_text(3, 200)} more")]
    result_df = find_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )
    assert values(result_df, "doc_id", "component_id", "n_rows") == [
        *[(1, 1, 500)] * 500,
        (2, 1, 1),
    ]
    assert sum(row_counts) == 2


def test_report_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_results(
        text_near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 2)
