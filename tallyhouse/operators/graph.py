"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import aggregate, project
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.storage.scratch import materialize, materialize_and_count


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Assign the same ``label`` to every ``node`` transitively connected by shared ``link`` values.

    Nodes that share no link are omitted. Each iteration merges every node into its neighbour with the
    lowest hash and drops links that are now internal to one node, so the graph shrinks by a
    constant factor regardless of its shape (randomised contraction; Bögeholz, Brand and Todor,
    2020). Links are never expanded into pairwise edges.
    """
    label_mappings = []
    for seed in count():
        links = aggregate(
            memberships,
            ["link"],
            leader=f"min(struct(xxhash64({seed}, node), node))",
            joins="min(node) < max(node)",
        )
        linked_nodes = memberships.join(
            materialize_if_large(links.filter("joins")), "link"
        )
        labels = aggregate(
            linked_nodes, ["node"], label="min(leader).node", first_link="min(link)"
        )
        # Duplicates do not affect the minimums, so deduplicate only here, before they can skew a merged node.
        merged, remaining_count = materialize_and_count(
            linked_nodes.select("node", "link")
            .distinct()
            .join(materialize_if_large(labels), "node")
        )
        label_mappings.append(
            project(merged.filter("link = first_link"), "node", "label")
        )
        if not remaining_count:
            break
        memberships = project(merged, "link", node="label")

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = project(labels, label="node", final="label")
        labels = project(
            mapping.join(final_labels, "label", "left"),
            "node",
            label="coalesce(final, label)",
        )
    return materialize(labels)


def resolve_hierarchy(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Compute the ``root``, ``depth`` and subtree totals for each ``node``, given its ``parent``.

    A node is a root if its parent is null, unknown or itself. Each of ``weight_cols`` is replaced by its
    sum over the node and all descendants. Nodes in or below a cycle have a null root and undefined sums.

    Uses pointer jumping: each iteration doubles the ancestor distance and the number of levels summed.
    """
    known_parents = project(nodes, parent="node", is_known="true")
    has_parent = "is_known AND parent <> node"
    state = project(
        nodes.join(known_parents, "parent", "left"),
        "node",
        *weight_cols,
        ancestor=f"if({has_parent}, parent, NULL)",
        root=f"if({has_parent}, NULL, node)",
        depth=f"if({has_parent}, NULL, 0)",
    )
    jump_distance, frontier_count = 1, True
    while frontier_count:
        # Nodes without an ancestor join to themselves to avoid skew on a null join key.
        with_targets = project(state, "*", target="coalesce(ancestor, node)")
        ancestors = project(
            state,
            target="node",
            next_ancestor="ancestor",
            next_root="root",
            next_depth="depth",
        )
        descendant_sums = aggregate(
            project(
                state.filter("ancestor IS NOT NULL"), *weight_cols, node="ancestor"
            ),
            ["node"],
            **{f"more_{weight}": f"try_sum({weight})" for weight in weight_cols},
        )
        next_state = project(
            with_targets.join(ancestors, "target").join(
                descendant_sums, "node", "left"
            ),
            "node",
            ancestor="next_ancestor",
            root="next_root",
            depth=f"coalesce(depth, next_depth + {jump_distance})",
            **{
                weight: f"try_add({weight}, coalesce(more_{weight}, 0))"
                for weight in weight_cols
            },
        )
        jump_distance *= 2
        state, frontier_count = materialize_and_count(
            next_state, f"depth = {jump_distance - 1}"
        )
    return state.drop("ancestor")
