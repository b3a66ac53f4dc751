"""Exact similarity searches that avoid all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    get_top_n_per_key,
    union_all,
)
from tallyhouse.operators.sizing import materialize_if_large, repartition_for_compute
from tallyhouse.storage.scratch import materialize, materialize_and_count


def find_single_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all ``left_text`` and ``right_text`` pairs with a Levenshtein distance of exactly 1.

    Both inputs must have distinct values in a ``text`` column. Matching strings become equal after deleting
    at most one character from each, so the join key is a hash of those deletion variants. Strings that
    only share a long prefix or suffix are never compared, and every candidate pair is verified.

    Neither side is broadcast. Spark would estimate the size of the variants from the input files, although
    there is one variant per character, and collect them all on the driver.
    """

    def with_text_ids(texts: DataFrame, side: str) -> DataFrame:
        return project(
            texts, **{f"{side}_id": "xxhash64(text)", f"{side}_text": "text"}
        ).hint("merge")

    def generate_variants(texts: DataFrame, side: str) -> DataFrame:
        deletions = project(
            repartition_for_compute(texts),
            "text",
            id="xxhash64(text)",
            cut="explode(sequence(0, length(text)))",
        )
        # Deleting any character in a run of repeats gives the same variant, so only delete the last one.
        distinct_deletions = deletions.filter(
            "cut = 0 OR substring(text, cut, 1) <> substring(text, cut + 1, 1)"
        )
        return project(
            distinct_deletions,
            f"id AS {side}_id",
            variant="xxhash64(left(text, cut - 1) || substring(text, cut + 1))",
        )

    variant_matches = generate_variants(left, "left").join(
        generate_variants(right, "right").hint("merge"), "variant"
    )
    candidates = variant_matches.drop("variant").distinct()
    pairs = candidates.join(with_text_ids(left, "left"), "left_id").join(
        with_text_ids(right, "right"), "right_id"
    )
    return project(
        pairs.filter("levenshtein(left_text, right_text, 1) = 1"),
        "left_text",
        "right_text",
    )


def find_most_similar_items(
    choices: DataFrame,
    count: int,
    min_shared: int = 2,
    *,
    heavy_user_items: int = 500,
    heavy_users: int = 256,
) -> DataFrame:
    """Return the top ``count`` ``other`` items for each ``item``, by the Jaccard ``similarity`` of their users.

    ``choices`` must contain distinct ``user`` and ``item`` pairs. Items need at least ``min_shared`` users
    in common, and ties are broken by the lower ``other``.

    Counting co-occurrences is quadratic in the items per user, which is prohibitive for a user with nearly
    every item. The top ``heavy_users`` users with more than ``heavy_user_items`` items are therefore
    excluded from the self-join. Each item stores its set of heavy users instead, which is used to
    complete the counts for pairs found through regular users. ``pairs_of_heavy_users`` then adds
    only the pairs that could still rank. These two tuning parameters do not affect the result.
    """
    choices = materialize_if_large(choices)
    user_item_counts = aggregate(choices, ["user"], items="count(*)").filter(
        f"items > {heavy_user_items}"
    )
    top_users, heavy_count = materialize_and_count(
        user_item_counts.orderBy(F.desc("items"), "user").limit(heavy_users)
    )
    flagged = choices.join(
        project(top_users, "user", heavy_user="user").hint("broadcast"), "user", "left"
    )
    items = materialize_if_large(
        aggregate(
            flagged,
            ["item"],
            users="count(*)",
            heavy_users="array_sort(collect_list(heavy_user))",
        )
    )

    def get_top_matches(*dfs: DataFrame) -> DataFrame:
        return get_top_n_per_key(
            union_all(dfs), ["item"], "similarity DESC, other", count
        )

    regular_choices = project(flagged.filter("heavy_user IS NULL"), "user", "item")
    cooccurrences = many_to_many_join(
        repartition_for_compute(regular_choices),
        project(regular_choices, "user", other="item"),
        "user",
        heavy_user_items,
    )
    pairs = aggregate(
        cooccurrences.filter("item < other"), ["item", "other"], in_common="count(*)"
    )
    other_items = project(
        items, other="item", other_users="users", other_heavy_users="heavy_users"
    )
    enriched_pairs = (
        pairs.filter(f"in_common + {heavy_count} >= {min_shared}")
        .join(items, "item")
        .join(other_items, "other")
    )
    best = get_top_matches(_score_symmetric_pairs(enriched_pairs, min_shared))
    if not heavy_count:
        return best

    # Pairs that also share regular users are undercounted here, but they are either already in ``best`` or cannot rank.
    best = materialize(best)
    heavy_pairs = with_columns(
        pairs_of_heavy_users(items, best, count, min_shared, heavy_user_items),
        in_common="0L",
    )
    candidates = get_top_n_per_key(
        _score_symmetric_pairs(heavy_pairs, min_shared),
        ["item"],
        "similarity DESC, other",
        count,
    )
    return get_top_matches(best, candidates.join(best, ["item", "other"], "left_anti"))


def pairs_of_heavy_users(
    items: DataFrame, best: DataFrame, count: int, min_shared: int, part_items: int
) -> DataFrame:
    """Return the distinct pairs that could rank through heavy users alone, pruning the rest with two exact bounds.

    First, such a pair's similarity is at most either item's fraction of heavy users, so an item whose
    ``best`` cutoff exceeds that fraction need not probe for matches. Second, items with the same heavy users
    have the same overlap with any given item, so only the ``count + 1`` with the fewest total users are
    candidates (one extra, as the probing item may be among them). Each user's pairs are split across tasks.
    """
    cutoffs = project(best.filter(f"position = {count}"), "item", bar="similarity")
    eligible = items.filter(f"size(heavy_users) >= {min_shared}")
    candidates = project(
        get_top_n_per_key(eligible, ["heavy_users"], "users, item", count + 1),
        "item",
        is_sought="true",
    )
    flagged_items = project(
        eligible.join(cutoffs, "item", "left").join(candidates, "item", "left"),
        *items.columns,
        seeks="size(heavy_users) / users >= coalesce(bar, 0)",
        is_sought="is_sought IS NOT NULL",
    )
    # Prefix filtering: a pair's first shared user is followed by at least ``min_shared - 1`` more in both sets.
    prefix_users = (
        f"explode(slice(heavy_users, 1, size(heavy_users) - {min_shared - 1}))"
    )
    items_by_user = project(materialize(flagged_items), "*", user=prefix_users)
    other_items = project(
        items_by_user.filter("is_sought"),
        "user",
        other="item",
        other_users="users",
        other_heavy_users="heavy_users",
        other_seeks="seeks",
    )
    cooccurrences = many_to_many_join(
        items_by_user.filter("seeks"), other_items, "user", part_items
    )
    one_way_pairs = cooccurrences.filter(
        "if(is_sought AND other_seeks, item < other, item <> other)"
    )
    return one_way_pairs.filter(
        "user = array_min(array_intersect(heavy_users, other_heavy_users))"
    )


def _score_symmetric_pairs(pairs: DataFrame, min_shared: int) -> DataFrame:
    """Add shared heavy users to ``in_common``, compute Jaccard similarity and emit each pair in both directions."""
    with_overlap = with_columns(
        pairs,
        in_common="in_common + size(array_intersect(heavy_users, other_heavy_users))",
    )
    return with_overlap.filter(f"in_common >= {min_shared}").selectExpr(
        "stack(2, item, users, other, other, other_users, item) AS (item, users, other)",
        "in_common",
        "in_common / (users + other_users - in_common) AS similarity",
    )
