"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated into one node, and each label's nodes are hash-partitioned into shards of
bounded size. Each shard's graph is built once and stored as rows. Every pair of shards within a label is
then searched once, with a beam width calibrated for recall on the graph being searched. Tasks emit link
counts and component memberships rather than the links, so output stays linear even for dense clusters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_groups
from tallyhouse.llm.components import merge_components, with_component_min
from tallyhouse.llm.corpus import checkpoint, temp_column_name
from tallyhouse.llm.hnsw import BLOCK_SIZE, HnswGraph
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.operators.sizing import broadcast_if_small

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_FINGERPRINT = "named_struct('high', xxhash64(label, embedding), 'low', xxhash64(size(embedding), embedding, label))"
_INITIAL_BEAM_WIDTH = 32


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    min_recall: float = 0.99,
    shard_size: int = 16_384,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Similarity is evaluated in double precision. Adds ``n_links``, ``component_id`` (the smallest ``vec_id``
    in the row's connected component), ``kept`` and ``audited_recall`` (the lowest recall measured for any
    search involving the row's shard).

    Each row counts as a separate vector, so duplicate rows link to each other. Rows with a null label, or an
    embedding that is null, empty, all zeros or has a null or non-finite element, are never linked. Embeddings
    of different lengths are not compared. A row with a null id is kept only if its component has no non-null
    id. Other columns pass through unless overwritten by a result column. Reduce ``shard_size`` for embeddings
    with many hundreds of dimensions.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    comparable = project(
        vectors.filter(_IS_COMPARABLE),
        "vec_id",
        fingerprint=_FINGERPRINT,
        family="xxhash64(label, size(embedding))",
        vector="CAST(embedding AS ARRAY<DOUBLE>)",
    )
    nodes = aggregate(
        comparable,
        ["fingerprint", "family"],
        vector="first(vector)",
        first_id="min(vec_id)",
        copies="count(*)",
    )
    nodes = checkpoint(with_columns(nodes, node="monotonically_increasing_id()"))
    results = checkpoint(
        _search_all_shards(
            checkpoint(_build_shard_graphs(nodes, shard_size)), min_cosine, min_recall
        )
    )

    node_stats = aggregate(
        results, ["node"], partners="sum(partners)", audited_recall="min(recall)"
    )
    components = merge_components(
        with_columns(nodes.drop("vector"), component="node"),
        results.filter("partners > 0"),
    )
    join_key = temp_column_name()
    findings = project(
        with_component_min(components, "first_id").join(node_stats, "node"),
        **{join_key: "fingerprint"},
        n_links="partners + copies - 1",
        component_id="smallest",
        audited_recall="audited_recall",
    )
    keyed = with_columns(
        vectors.drop(*findings.columns),
        **{join_key: f"if({_IS_COMPARABLE}, {_FINGERPRINT}, NULL)"},
    )
    return with_columns(
        keyed.join(broadcast_if_small(checkpoint(findings)), join_key, "left").drop(
            join_key
        ),
        n_links="coalesce(n_links, 0L)",
        component_id="bigint(coalesce(component_id, vec_id))",
        kept="vec_id <=> coalesce(component_id, vec_id)",
    )


def _build_shard_graphs(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Build an HNSW graph per shard and return each node with its ``shard``, graph index ``slot`` and ``edges``."""
    shard_counts = checkpoint(
        aggregate(nodes, ["family"], n_shards=f"ceil(count(*) / {shard_size})")
    )
    passthrough_cols = ["family", "shard", "n_shards", "node", "copies", "vector"]
    sharded = with_columns(
        nodes.join(broadcast_if_small(shard_counts), "family"),
        shard="pmod(fingerprint.high, n_shards)",
    )

    def build_graph(members: list[tuple]) -> Iterator[tuple]:
        members.sort(key=attrgetter("draw"))
        graph = HnswGraph.build(_normalize_embeddings(members))
        return (
            (*member[:-1], slot, graph.edges_of(slot))
            for slot, member in enumerate(members)
        )

    return map_groups(
        project(sharded, *passthrough_cols, draw="fingerprint.low"),
        ["family", "shard"],
        build_graph,
        """family long, shard long, n_shards long, node long, copies long, vector array<double>,
        slot int, edges array<int>""",
    )


def _search_all_shards(
    graphs: DataFrame, min_cosine: float, min_recall: float
) -> DataFrame:
    paired = with_columns(graphs, partner="explode(sequence(0L, n_shards - 1))")
    return map_groups(
        with_columns(
            paired, searched="least(shard, partner)", asking="greatest(shard, partner)"
        ),
        ["family", "searched", "asking"],
        partial(_search_shard, min_cosine, min_recall),
        "node long, link long, partners long, recall double",
    )


def _search_shard(
    min_cosine: float, min_recall: float, members: list[tuple]
) -> Iterator[tuple]:
    """Query one shard's graph with vectors from the same or another shard.

    Yields each node with its component representative, its number of linked rows and the measured recall.
    """
    members.sort(key=attrgetter("shard", "slot"))
    n_indexed = sum(member.shard == member.searched for member in members)
    query_ids = np.flatnonzero([member.shard == member.asking for member in members])
    if not n_indexed or not len(query_ids):
        return
    vectors = _normalize_embeddings(members)
    row_counts = np.array([member.copies for member in members])
    graph = HnswGraph.restore(
        vectors[:n_indexed], [member.edges for member in members[:n_indexed]]
    )
    beam_width, recall = _calibrate_beam_width(
        graph, vectors, query_ids, min_cosine, min_recall
    )

    link_counts = np.zeros(len(members), int)
    labels = np.arange(len(members))
    for start in range(0, len(query_ids), BLOCK_SIZE):
        block = query_ids[start : start + BLOCK_SIZE]
        nodes, matches = graph.within(vectors[block], block, min_cosine, beam_width)
        # Within a shard both ends of a link are queried; count it only from the higher index to avoid double counting.
        matches &= nodes < block[:, None]
        link_counts[block] += matches @ row_counts[nodes]
        link_counts[nodes] += row_counts[block] @ matches
        for row in np.flatnonzero(matches.any(axis=1)):
            labels_to_merge = labels[np.append(nodes[matches[row]], block[row])]
            labels[np.isin(labels, labels_to_merge, kind="table")] = (
                labels_to_merge.min()
            )
    for member, label, count in zip(
        members, labels.tolist(), link_counts.tolist(), strict=True
    ):
        yield member.node, members[label].node, count, recall


def _calibrate_beam_width(
    graph: HnswGraph,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    min_cosine: float,
    min_recall: float,
) -> tuple[int, float]:
    """Double the beam width until recall against brute force reaches ``min_recall``; return the width and recall.

    Recall is measured on two samples. The first is drawn from the real queries. Since those may have no
    matches, the second is synthetic: indexed vectors rotated to just within the similarity threshold,
    which are the hardest matches to find.
    """
    rng = np.random.default_rng(0)
    sample_ids = rng.choice(query_ids, min(BLOCK_SIZE, len(query_ids)), replace=False)
    rotated = _rotate_randomly(
        graph.vectors[rng.integers(len(graph.vectors), size=BLOCK_SIZE)],
        min_cosine,
        rng,
    )
    samples = [(vectors[sample_ids], sample_ids), (rotated, np.full(BLOCK_SIZE, -1))]
    node_ids = np.arange(len(graph.vectors))
    exact_counts = [
        ((queries @ graph.vectors.T >= min_cosine) & (node_ids != ids[:, None])).sum(
            axis=1
        )
        for queries, ids in samples
    ]

    def measure_recall(beam_width: int) -> float:
        counts = (
            graph.within(queries, ids, min_cosine, beam_width)[1].sum(axis=1)
            for queries, ids in samples
        )
        recalls = (
            count[exact > 0] / exact[exact > 0]
            for count, exact in zip(counts, exact_counts, strict=True)
        )
        return min(
            (float(per_query.mean()) for per_query in recalls if len(per_query)),
            default=1.0,
        )

    beam_width = _INITIAL_BEAM_WIDTH
    while (recall := measure_recall(beam_width)) < min_recall and beam_width < len(
        graph.vectors
    ):
        beam_width *= 2
    return beam_width, recall


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    angle = 0.99 * np.arccos(cosine)
    return np.cos(angle) * vectors + np.sin(angle) * orthogonal


def _normalize_embeddings(members: Sequence[tuple]) -> np.ndarray:
    vectors = np.stack([member.vector for member in members])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
