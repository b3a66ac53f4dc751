"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Only the connected components matter, so texts that are already connected are not compared, and no step
materializes pairs. Identical shingle sets are first deduplicated into one node. Two passes follow:

1. Each node that shares a band is assigned a home block: a bounded-size block in its largest bucket.
   Linking within blocks connects nearly all of a group, however large, in linear work.
2. In each bucket that still has several components, the nodes outside the largest are compared with all
   others using only sketches. For each candidate pair, one text is routed to the other's home block. If
   there are so many such nodes that this would be quadratic, ``llm.prefixes`` first splits the bucket losslessly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache, partial
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_groups, map_rows
from tallyhouse.llm.components import merge_components, with_component_min
from tallyhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    join_findings,
    select_keyed_texts,
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_clean_up,
)
from tallyhouse.llm.prefixes import assign_prefix_buckets
from tallyhouse.llm.sketches import (
    Sketcher,
    pairwise_hamming_distances,
    build_shingle_set,
)
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
)
from tallyhouse.storage.scratch import ROW_POSITION_HASH

_BLOCK_BYTES = 1_500_000
_MAX_SMALL_BUCKET_BLOCKS = 2
_SKETCH_COLUMNS = ["n_shingles", "sketch", "whole_sketch"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 40,
    band_samples: int = 6,
    block_size: int = 256,
) -> DataFrame:
    """Group near duplicates into connected components; add ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the exact Jaccard similarity of their word shingle sets is at least
    ``similarity``. With the defaults, a pair at exactly 0.8 is missed about once in 150,000 times.
    ``component_id`` is the group's smallest ``doc_id``, and that document is ``kept``; tied or null ids
    are ordered by text hash. A text without words is never linked. ``n_rows`` counts the copies of the
    row. ``block_size`` only affects how the work is partitioned. See ``llm.corpus`` for edge-case rows.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and a shingle needs at least one word"
        )
    sketcher = Sketcher(shingle_words, bands, band_samples)
    least = Fraction(similarity).limit_denominator(10**6)
    return join_findings(
        docs,
        checkpoint_and_clean_up(
            docs.sparkSession,
            partial(_find_duplicate_groups, docs, sketcher, least, block_size),
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` group. Exact duplicate rows are also reduced to one."""
    kept_docs = find_near_duplicates(
        project(docs, "doc_id", "text", original="struct(*)"), **options
    ).filter("kept")
    deduplicated = aggregate(
        kept_docs.filter("n_rows > 1"),
        ["doc_id", "text"],
        original="min_by(original, to_json(original))",
    )
    return (
        kept_docs.filter("n_rows = 1")
        .select("original.*")
        .unionAll(deduplicated.select("original.*"))
    )


def _find_duplicate_groups(
    docs: DataFrame, sketcher: Sketcher, least: Fraction, block_size: int
) -> DataFrame:
    texts = project(select_keyed_texts(docs), "doc.*", text="binary(text)")
    signatures = checkpoint(_compute_signatures(texts, sketcher))
    shingle_sets = checkpoint(_deduplicate_shingle_sets(signatures))
    memberships = checkpoint(_find_shared_buckets(shingle_sets, block_size))
    candidates = _with_texts(
        checkpoint(_assign_home_blocks(shingle_sets, memberships)), texts
    )

    def verify_and_merge(nodes: DataFrame, comparison_groups: DataFrame) -> DataFrame:
        members = comparison_groups.select(
            "meeting", "component", "home", "text", *_SKETCH_COLUMNS
        )
        links = map_groups(
            members,
            ["meeting"],
            partial(_verify_links, sketcher, least),
            "node long, link long",
        )
        return merge_components(nodes, links)

    nodes = project(
        shingle_sets, "node", "set_print", doc="struct(id, print)", component="node"
    )
    nodes = checkpoint(
        verify_and_merge(
            nodes,
            with_columns(
                candidates, meeting="explode(blocks)", component="node", home="node"
            ),
        )
    )

    node_states = checkpoint(
        candidates.select("node", "home", "n_bytes", *_SKETCH_COLUMNS).join(
            nodes["node", "component"], "node"
        )
    )
    unresolved = _find_unresolved_memberships(
        memberships, node_states, candidates, sketcher, least, block_size
    )
    routes = map_groups(
        _assign_tiles(unresolved, node_states),
        ["tile"],
        partial(_route_candidates, sketcher, least),
        "node long, component long, n_bytes long, venue long, is_host boolean",
    )
    routes, n_routes = checkpoint_and_count(routes.distinct())
    if n_routes:
        nodes = verify_and_merge(
            nodes,
            candidates.drop("home").join(
                _build_comparison_groups(routes, block_size), "node"
            ),
        )
    return _label_duplicates(signatures, with_component_min(nodes, "doc"))


def _compute_signatures(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    return map_rows(
        texts,
        lambda rows: (
            (row.id, row.print, len(row.text), *sketcher.describe(row.text))
            for row in rows
        ),
        """id long, print long, n_bytes long, n_shingles long, set_print binary, bands array<long>,
        sketch binary, whole_sketch binary""",
    )


def _deduplicate_shingle_sets(described: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty shingle set, with its first document and whether that row ``is_repeated``."""
    first_doc_expr = (
        f"min({struct_expr(['id', 'print', 'n_bytes', 'bands', *_SKETCH_COLUMNS])})"
    )
    is_repeated = "min_by(place, struct(id, print, place)) <> min_by(place, struct(id, print, ~place))"
    non_empty = with_columns(described, place=ROW_POSITION_HASH).filter(
        "n_shingles > 0"
    )
    shingle_sets = aggregate(
        non_empty, ["set_print"], first=first_doc_expr, is_repeated=is_repeated
    )
    return project(
        shingle_sets,
        "set_print",
        "first.*",
        "is_repeated",
        node="monotonically_increasing_id()",
    )


def _find_shared_buckets(shingle_sets: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``, with the bucket's ``size`` and block count."""
    memberships = project(shingle_sets, "node", "n_bytes", bucket="explode(bands)")
    buckets = aggregate(
        memberships, ["bucket"], size="count(*)", n_blocks=_block_count_expr(block_size)
    )
    return memberships.drop("n_bytes").join(
        checkpoint(buckets.filter("size > 1")), "bucket"
    )


def _assign_home_blocks(shingle_sets: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each node a ``home`` block in its largest bucket.

    If that bucket spans several blocks, the node also joins a block of its second bucket, which connects the blocks.
    """
    with_blocks = with_columns(
        memberships, block="xxhash64(bucket, pmod(xxhash64(bucket, node), n_blocks))"
    )
    ranked = aggregate(
        with_blocks,
        ["node"],
        best="sort_array(collect_list(struct(size, bucket, n_blocks, block)), false)",
    )
    home_blocks = project(
        ranked,
        "node",
        home="best[0].block",
        blocks="slice(best.block, 1, if(best[0].n_blocks > 1, 2, 1))",
    )
    return shingle_sets.select(
        "node", "id", "print", "is_repeated", "n_bytes", *_SKETCH_COLUMNS
    ).join(home_blocks, "node")


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one checkpointed row per node, with its text. Only duplicate rows need a shuffle to deduplicate."""
    joined, n_repeated = checkpoint_and_count(
        texts.join(nodes, ["id", "print"]), "is_repeated"
    )
    if not n_repeated:
        return joined
    return joined.filter("NOT is_repeated").unionAll(
        checkpoint(joined.filter("is_repeated").dropDuplicates(["node"]))
    )


def _find_unresolved_memberships(
    memberships: DataFrame,
    node_states: DataFrame,
    candidates: DataFrame,
    sketcher: Sketcher,
    least: Fraction,
    block_size: int,
) -> DataFrame:
    """Return the memberships of buckets that may still yield a link, replacing oversized buckets with prefix buckets."""

    def with_node_state(memberships: DataFrame) -> DataFrame:
        return checkpoint(
            memberships.join(node_states["node", "component", "home"], "node")
        )

    members = with_node_state(project(memberships, "bucket", "node", is_core="true"))
    is_oversized = f"blocks[0] > {_MAX_SMALL_BUCKET_BLOCKS}"
    buckets, n_oversized = checkpoint_and_count(
        _find_unresolved_buckets(members, block_size), is_oversized
    )
    unresolved = members.join(buckets.filter(f"NOT {is_oversized}"), "bucket")
    if not n_oversized:
        return unresolved
    nodes_to_rebucket = checkpoint(
        members.join(buckets.filter(is_oversized), "bucket").select("node").distinct()
    )
    rebucketed = with_node_state(
        assign_prefix_buckets(
            candidates.join(nodes_to_rebucket, "node"), sketcher, least
        )
    )
    return unresolved.unionByName(
        rebucketed.join(
            checkpoint(_find_unresolved_buckets(rebucketed, block_size)), "bucket"
        )
    )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that span several components and home blocks.

    Each has its ``largest`` component and the number of ``blocks`` per membership kind (see ``_assign_tiles``).
    """
    component_stats = aggregate(
        members,
        ["bucket", "component"],
        size="count(*)",
        cores="count_if(is_core)",
        low="min(home)",
        high="max(home)",
    )
    buckets = aggregate(
        with_columns(component_stats, rims="size - cores"),
        ["bucket"],
        is_open="count(*) > 1 AND min(low) < max(high)",
        largest="max(struct(size, component, cores, rims))",
        cores="sum(cores)",
        rims="sum(rims)",
    )
    member_counts = (
        "array(cores - largest.cores, rims - largest.rims, largest.cores, largest.rims)"
    )
    block_counts = f"transform({member_counts}, n -> ceil(n / {block_size}))"
    return project(
        buckets.filter("is_open"),
        "bucket",
        blocks=block_counts,
        largest="largest.component",
    )


def _assign_tiles(memberships: DataFrame, node_states: DataFrame) -> DataFrame:
    """Partition each bucket into tiles of two blocks, so that every remaining candidate pair shares a tile.

    In such a pair, one node is outside the largest component (``is_stray``) and one is a core member
    (``is_core``). A membership's ``kind`` sets a bit for each property it lacks, so two blocks are paired
    if their kinds share no bit. A block is not paired with itself, since it already appears in another tile.
    """
    with_kinds = with_columns(
        memberships.join(node_states.drop("component", "home"), "node"),
        is_stray="component <> largest",
        kind="2 * int(component = largest) + int(NOT is_core)",
    )
    with_blocks = with_columns(with_kinds, block="4 * pmod(home, blocks[kind]) + kind")
    compatible_blocks = "if((kind & other) = 0 AND n > 0, sequence(bigint(other), 4 * n - 1, 4L), array())"
    partner_blocks = f"array_remove(flatten(transform(blocks, (n, other) -> {compatible_blocks})), block)"
    tile_key = "xxhash64(bucket, least(block, partner), greatest(block, partner))"
    return project(
        with_columns(with_blocks, partner=f"explode({partner_blocks})"),
        *node_states.columns,
        "is_stray",
        tile=tile_key,
    )


def _build_comparison_groups(routes: DataFrame, block_size: int) -> DataFrame:
    """Salt the nodes routed to each block into bounded-size groups, and replicate the block's own nodes to each.

    In the result, ``meeting`` is the group key and ``home`` distinguishes the block's own nodes from routed ones.
    """
    salt_counts = aggregate(
        routes.filter("NOT is_host"), ["venue"], parties=_block_count_expr(block_size)
    )
    salt_expr = "explode(if(is_host, sequence(0L, parties - 1), array(pmod(xxhash64(node), parties))))"
    with_salt_counts = routes.join(
        checkpoint(salt_counts.filter("parties > 1")), "venue", "left"
    ).fillna(1, "parties")
    salted = with_columns(with_salt_counts, party=salt_expr)
    return project(
        salted,
        "node",
        "component",
        meeting="xxhash64(venue, party)",
        home="bigint(is_host)",
    )


def _block_count_expr(block_size: int) -> str:
    return f"ceil(greatest(count(*) / {block_size}, sum(n_bytes) / {_BLOCK_BYTES}))"


def _label_duplicates(described: DataFrame, nodes: DataFrame) -> DataFrame:
    documents = aggregate(
        described, ["id", "print", "n_shingles", "set_print"], n_rows="count(*)"
    )
    with_components = documents.join(
        nodes.select("set_print", "smallest"), "set_print", "left"
    )
    return project(
        with_components,
        "n_shingles",
        doc="struct(id, print)",
        component_id=f"nullif(coalesce(smallest.id, id), {NULL_ID_SENTINEL}L)",
        kept="coalesce(smallest = struct(id, print), true)",
        n_rows="n_rows",
    )


def _compute_candidate_mask(
    sketcher: Sketcher, least: Fraction, nodes: Sequence[tuple]
) -> np.ndarray:
    """Return a mask of the node pairs that differ in component and ``home`` and pass the size and sketch filters."""
    components, home_blocks, sizes = np.array(
        [(node.component, node.home, node.n_shingles) for node in nodes]
    ).T
    large_enough = sizes[:, None] * least.denominator >= sizes * least.numerator
    max_symmetric_diff = (
        (sizes[:, None] + sizes)
        * (least.denominator - least.numerator)
        // sum(least.as_integer_ratio())
    )
    is_similar = pairwise_hamming_distances(
        [node.sketch for node in nodes]
    ) <= sketcher.most_odd_bits(float(least))
    is_similar &= (
        pairwise_hamming_distances([node.whole_sketch for node in nodes])
        <= max_symmetric_diff
    )
    return (
        is_similar
        & large_enough
        & large_enough.T
        & (components[:, None] != components)
        & (home_blocks[:, None] != home_blocks)
    )


def _route_candidates(
    sketcher: Sketcher, least: Fraction, nodes: list[tuple]
) -> Iterator[tuple]:
    """For each candidate pair, route the node outside the largest component to the other's home block.

    If both are outside it, the later one in sort order is routed.
    """
    nodes.sort(key=attrgetter("is_stray", "home"))
    home_blocks = np.array([node.home for node in nodes])
    candidate_mask = np.tril(_compute_candidate_mask(sketcher, least, nodes))
    for node, target_mask, is_target in zip(
        nodes, candidate_mask, candidate_mask.any(axis=0), strict=True
    ):
        for target_block in {
            *home_blocks[target_mask].tolist(),
            *([node.home] if is_target else []),
        }:
            yield node.node, node.component, node.n_bytes, target_block, target_block == node.home


def _verify_links(
    sketcher: Sketcher, least: Fraction, nodes: Sequence[tuple]
) -> set[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, skipping connected ones, and return the component merges."""
    get_shingles = cache(
        lambda index: build_shingle_set(nodes[index].text, sketcher.width)
    )
    labels = np.array([node.component for node in nodes])
    for i, is_candidate in enumerate(
        np.tril(_compute_candidate_mask(sketcher, least, nodes))
    ):
        for j in np.flatnonzero(is_candidate & (labels != labels[i])).tolist():
            if labels[j] != labels[i]:
                intersection_size = len(get_shingles(i) & get_shingles(j))
                union_size = (
                    len(get_shingles(i)) + len(get_shingles(j)) - intersection_size
                )
                if (
                    intersection_size * least.denominator
                    >= union_size * least.numerator
                ):
                    labels[labels == labels[i]] = labels[j]
    merges = {
        (node.component, label)
        for node, label in zip(nodes, labels.tolist())
        if node.component != label
    }
    return merges | {(label, label) for _, label in merges}
