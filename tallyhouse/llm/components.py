"""Connected components of near-duplicates. Tasks emit component memberships rather than pairwise edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import checkpoint, checkpoint_and_count
from tallyhouse.operators.graph import find_connected_components
from tallyhouse.operators.relational import aggregate, with_columns, project


def merge_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Merge ``component`` ids, listed as ``node`` in ``memberships``, that are transitively connected by ``link``."""
    memberships, count = checkpoint_and_count(memberships.select("node", "link"))
    if not count:
        return nodes
    labels = project(
        find_connected_components(memberships), component="node", united="label"
    )
    return with_columns(
        nodes.join(labels, "component", "left"), component="coalesce(united, component)"
    ).drop("united")


def with_component_min(nodes: DataFrame, column: str) -> DataFrame:
    """Add a ``smallest`` column holding the minimum of ``column`` within each ``component``."""
    nodes = checkpoint(nodes)
    component_mins = checkpoint(
        aggregate(nodes, ["component"], smallest=f"min({column})")
    )
    return nodes.join(component_mins, "component")
