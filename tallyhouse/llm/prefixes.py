"""Prefix filtering on rare shingles, for large sets of texts that share MinHash bands but are not near duplicates.

Pages generated from one template are a typical case. Sort all their shingles by ascending frequency.
The overlap of two sets is bounded by what each has left from their first common shingle on, so similar sets
must share a shingle within a short prefix, and within an even shorter one of the smaller set (Xiao, Wang, Lin
and Yu, 2008). Template shingles sort last, so they only group pages that have little other content.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_rows
from tallyhouse.llm.corpus import checkpoint
from tallyhouse.llm.sketches import Sketcher
from tallyhouse.operators.relational import aggregate, project


def assign_prefix_buckets(
    nodes: DataFrame, sketcher: Sketcher, min_similarity: Fraction
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` for every shingle of its ``text`` that could be the first shared with a match.

    Any two nodes that reach ``min_similarity`` share a bucket in which one of them has ``is_core`` set.
    """
    shingle_sets = map_rows(
        nodes.select("node", "text"),
        lambda rows: (
            (row.node, sketcher.hashed_shingles(row.text).view(np.int64))
            for row in rows
        ),
        "node long, shingles array<long>",
    )
    postings = project(
        checkpoint(shingle_sets),
        "node",
        size="size(shingles)",
        bucket="explode(shingles)",
    )
    shared_shingles = checkpoint(
        aggregate(postings, ["bucket"], holders="count(*)").filter("holders > 1")
    )

    # If this is the first shingle two sets share, ``reach`` is the largest size at which the other set can still match.
    n_remaining = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket))"
    )
    max_match_size = f"{n_remaining} * {min_similarity.numerator + min_similarity.denominator} DIV {min_similarity.numerator} - size"
    memberships = project(
        postings.join(shared_shingles, "bucket"),
        "bucket",
        "node",
        "size",
        reach=max_match_size,
    )
    memberships = checkpoint(
        memberships.filter(
            f"reach * {min_similarity.denominator} >= size * {min_similarity.numerator}L"
        )
    )
    core_bounds = checkpoint(
        aggregate(
            memberships.filter("reach >= size"),
            ["bucket"],
            smallest="min(size)",
            furthest="max(reach)",
        )
    )
    candidates = memberships.join(core_bounds, "bucket").filter(
        "reach >= smallest AND size <= furthest"
    )
    return project(candidates, "bucket", "node", is_core="reach >= size")
