"""Tests for embedding near-duplicate detection, checked against the full cosine similarity matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm.embedding_duplicates import find_embedding_duplicates
from tallyhouse.llm.hnsw import HnswGraph
from tallyhouse.llm.queries import embedding_near_duplicates
from tests.llm.corpora import collect_sorted, compute_component_labels, stored

COLUMNS = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_graph_round_trips_and_wider_beam_improves_recall():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((3000, 64)))
    original = HnswGraph.build(vectors)
    restored = HnswGraph.restore(
        vectors, [original.edges_of(node) for node in range(3000)]
    )
    assert len(restored.layers) == 3 and all(
        map(np.array_equal, restored.layers, original.layers)
    )
    queries = l2_normalize(vectors[-200:] + 0.03 * rng.standard_normal((200, 64)))
    narrow_hits, wide_hits = (
        restored.within(queries, np.full(200, -1), 0.93, beam_width)[1].sum()
        for beam_width in (4, 64)
    )
    assert narrow_hits < wide_hits and 198 <= wide_hits <= 200


@pytest.mark.parametrize("shard_size", [300, 16_384])
def test_pairs_clusters_and_exact_duplicates_match_brute_force(
    spark, tiny_tasks, shard_size
):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((1200, 32))
    near_duplicates = base_vectors[:300] + 0.35 * rng.standard_normal((300, 32))
    dense_cluster, loose_cluster = (
        base_vectors[i] + noise * rng.standard_normal((300, 32))
        for i, noise in ((400, 0.02), (402, 0.3))
    )
    vectors = np.concatenate(
        [
            base_vectors,
            near_duplicates,
            dense_cluster,
            loose_cluster,
            base_vectors[:50],
            7 * base_vectors[:50],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )

    df = spark.createDataFrame(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), COLUMNS
    )
    rows = collect_sorted(
        find_embedding_duplicates(df, shard_size=shard_size), "vec_id"
    )
    degrees, component_ids = np.array(
        [(row.n_links, row.component_id) for row in rows]
    ).T
    expected = np.array(
        compute_component_labels(len(rows), np.argwhere(np.triu(adjacency)).tolist())
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and (
        expected[component_ids] == expected
    ).all()
    assert (degrees == adjacency.sum(axis=1)).mean() > 0.99 and (
        component_ids == expected
    ).mean() > 0.99
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.audited_recall >= 0.99
        for row in rows
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*invalid_vectors, [1.0, 1.0, 0.0], [5.0]])
    ]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
    ]
    matched_rows = [
        (30, [1e-200, 1e-200], 1),
        (31, [1e200, 1e200], 1),
        (31, [1e200, 1e200], 1),
        (None, [1.0, 1.1], 1),
    ]
    df = spark.createDataFrame(unmatched_rows + matched_rows, COLUMNS).selectExpr(
        "*", "'mine' AS node", "'mine' AS kept"
    )
    actual = [
        (row.vec_id, row.n_links, row.component_id, row.kept)
        for row in find_embedding_duplicates(df).collect()
    ]
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert find_embedding_duplicates(df.limit(0)).isEmpty()


def test_report_includes_all_vectors(spark, sample_dir):
    rows = collect_sorted(embedding_near_duplicates(spark, sample_dir), "vec_id")
    assert [row.vec_id for row in rows] == sorted(
        row["vec_id"] for row in stored(sample_dir, "embeddings")
    )
