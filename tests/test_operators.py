"""Tests for the generic operators, checked against brute-force reference implementations."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from tallyhouse.operators import scan as running
from tallyhouse.operators import similarity
from tallyhouse.operators.graph import find_connected_components, resolve_hierarchy
from tallyhouse.operators.joins import (
    asof_join,
    decode,
    get_min_effective_value,
    many_to_many_join,
)
from tallyhouse.operators.keys import (
    offset_surrogate_keys,
    with_sequential_keys,
    with_surrogate_keys,
)
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_earliest_per_key,
    get_latest_per_key,
    replicate_rows,
)
from tallyhouse.operators.rolling import with_trailing_extremes
from tallyhouse.operators.scan import with_running_aggregates, with_rank
from tallyhouse.operators.similarity import (
    find_most_similar_items,
    find_single_edit_pairs,
)
from tallyhouse.operators.sizing import TASK_ROWS_SETTING, is_small
from tallyhouse.operators.versions import build_history, join_version_as_of
from tallyhouse.session import with_settings
from tallyhouse.storage.scratch import materialize
from tests.helpers import parse_date, make_df, get_physical_plan, values


@pytest.fixture(params=["whole keys", "hot keys split"])
def either_way(request):
    if request.param == "hot keys split":
        request.getfixturevalue("tiny_tasks")


def test_running_aggregates_match_brute_force(spark, either_way):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, *"abcdef"]),
            n,
            rng.choice([None, None, n % 17]),
        )
        for n in range(250)
    ]
    rows += [("mostly null", 1000 + n, 5 if n == 30 else None) for n in range(90)]
    result_df = with_running_aggregates(
        make_df(spark, "k string, n int, v int", rows),
        ["k"],
        ["n"],
        position=running.position(),
        total=running.sum_preceding("v"),
        known=running.forward_fill("v"),
        coming=running.backward_fill("v"),
        before=running.previous("v"),
        after=running.next_non_null("v"),
        least=running.running_min("v"),
        least_later=running.min_following("v"),
    )
    expected = []
    for key, seq_no, value in rows:
        preceding = [v for k, n, v in rows if k == key and n < seq_no and v is not None]
        following = [v for k, n, v in rows if k == key and n > seq_no and v is not None]
        current = [] if value is None else [value]
        expected.append(
            (
                sum(k == key and n <= seq_no for k, n, _ in rows),
                sum(preceding) if preceding else None,
                *(
                    [None, *preceding, *current][-1],
                    [*current, *following, None][0],
                    [None, *preceding][-1],
                    [*following, None][0],
                ),
                *(min(preceding + current, default=None), min(following, default=None)),
            )
        )
    assert values(result_df, *result_df.columns[3:], by="n") == expected


def test_running_aggregates_distribute_duplicate_rows_across_partitions(
    spark, tiny_tasks
):
    duplicates_df = spark.range(4000).selectExpr("'hot' AS k", "1 AS n")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, settings):
        numbered_df = with_columns(
            with_running_aggregates(
                duplicates_df, ["k"], ["n"], position=running.position()
            ),
            task="spark_partition_id()",
        )
        rows = values(numbered_df, "position", "task")
    assert [position for position, _ in rows] == list(range(1, 4001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4000 / 3


def test_rank_is_descending_within_each_key(spark, either_way):
    rows = [(n, [None, "a", "b"][n % 3], n * n % 53) for n in range(200)]
    ranked_df = with_rank(
        make_df(spark, "n int, k string, v int", rows), "rank", ["k"], "v"
    )
    assert values(ranked_df, "rank", by="n") == [
        1 + sum(k == key and v > value for _, k, v in rows) for _, key, value in rows
    ]


@pytest.mark.parametrize(
    ("forward", "allow_equal"), list(product([False, True], repeat=2))
)
def test_asof_join_matches_nearest_event(spark, tiny_tasks, forward, allow_equal):
    rng = random.Random(2)
    rows = [
        (n, rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(20)]))
        for n in range(120)
    ]
    events = [
        (key, time, f"{key} at {time}")
        for key in (1, 2, None)
        for time in (None, 3, 4, 11, 15)
    ]
    joined_df = asof_join(
        make_df(spark, "n int, k int, t int", rows),
        make_df(spark, "k int, t int, label string", events + events),
        ["k"],
        ["t"],
        forward=forward,
        allow_equal=allow_equal,
    )

    def find_nearest_label(key, time):
        gaps = [
            ((t - time) * (1 if forward else -1), label)
            for k, t, label in events
            if None not in (k, t, time) and k == key
        ]
        return min(
            (gap for gap in gaps if gap[0] > 0 or allow_equal and gap[0] == 0),
            default=(0, None),
        )[1]

    assert values(joined_df, "label", by="n") == [
        find_nearest_label(key, time) for _, key, time in rows
    ]


def test_version_lookup_skips_versions_superseded_on_same_day(spark):
    jan_1 = parse_date("2020-01-01")
    jan_5 = parse_date("2020-01-05")
    history_df = build_history(
        make_df(
            spark,
            "k int, n int, effective_date date",
            [(1, 1, jan_1), (1, 2, jan_5), (1, 3, jan_5)],
        ),
        "k",
        ["n"],
    )
    assert values(history_df, "version", "end_date", "is_current") == [
        (1, jan_5, False),
        (2, jan_5, False),
        (3, datetime.date.max, True),
    ]

    lookup_dates = [
        None,
        parse_date("2019-12-31"),
        parse_date("2020-01-04"),
        jan_5,
        datetime.date.max,
    ]
    facts_df = make_df(spark, "k int, d date", [(1, date) for date in lookup_dates])
    assert values(
        join_version_as_of(facts_df, history_df, "k", "d", "version"), "version", by="d"
    ) == [None, None, 1, 3, 3]


def test_backdated_change_overrides_earlier_versions(spark):
    changes = [
        (1, 1, parse_date("2020-01-01")),
        (1, 2, parse_date("2020-03-01")),
        (1, 3, parse_date("2020-02-01")),
    ]
    history_df = build_history(
        make_df(spark, "k int, n int, effective_date date", changes), "k", ["n"]
    )
    facts_df = make_df(
        spark,
        "k int, d date",
        [(1, parse_date(date)) for date in ("2020-01-31", "2020-02-15", "2020-03-15")],
    )
    assert values(
        join_version_as_of(facts_df, history_df, "k", "d", "version"), "version", by="d"
    ) == [1, 3, 3]


def test_version_lookups_in_long_history_match_brute_force(spark):
    rng = random.Random(4)
    start = parse_date("2020-01-01")
    changes = [
        (1, n, start + datetime.timedelta(n * n // 20 + rng.randint(-6, 6)))
        for n in range(1, 90)
    ]
    changes = [
        (1, 1, parse_date("0202-01-01")),
        *changes[1:],
        (1, 90, parse_date("9020-01-01")),
        (1, 91, parse_date("9021-01-01")),
    ]
    changes += [(2, 1, start), (2, 2, parse_date("2020-09-01"))]
    lookups = [
        (key, start + datetime.timedelta(offset))
        for key in (1, 2, 3)
        for offset in range(-40, 460)
    ]
    lookups = sorted(
        lookups
        + [(1, datetime.date(year, 6, 1)) for year in (100, 1900, 3000, 9020, 9999)]
    )
    history_df = build_history(
        make_df(spark, "k int, n int, effective_date date", changes), "k", ["n"]
    )
    joined_df = join_version_as_of(
        make_df(spark, "k int, d date", lookups), history_df, "k", "d", "version"
    )
    expected = [
        max(
            (
                n
                for k, n, effective_date in changes
                if k == key and effective_date <= date
            ),
            default=None,
        )
        for key, date in lookups
    ]
    assert values(joined_df, "version", by="k, d") == expected


@pytest.mark.parametrize("span", [1, 7, 365])
def test_trailing_extremes_match_sliding_window(spark, span):
    rng = random.Random(span)
    start = parse_date("1969-12-20")
    prices = [None, 1, 2, 3, 3, 5, 8, 13]
    rows = [
        (
            key,
            start + datetime.timedelta(offset),
            rng.choice(prices),
            rng.choice(prices),
        )
        for key in "ab"
        for offset in sorted({0, span - 1, span, *rng.sample(range(4 * span + 30), 25)})
    ]
    extremes_df = with_trailing_extremes(
        make_df(spark, "k string, d date, high int, low int", rows),
        "k",
        "d",
        "high",
        "low",
        span,
    )
    expected = []
    for key, date, _, _ in rows:
        window = [
            row for row in rows if row[0] == key and 0 <= (date - row[1]).days < span
        ]
        high = max(
            ((row[2], row[1]) for row in window if row[2]),
            key=lambda pair: pair[0],
            default=(None, None),
        )
        low = min(((row[3], row[1]) for row in window if row[3]), default=(None, None))
        expected.append((len(window), *high, *low))
    assert (
        values(
            extremes_df,
            "trailing_rows",
            "trailing_high",
            "high_date",
            "trailing_low",
            "low_date",
            by="k, d",
        )
        == expected
    )


def test_replicate_rows_handles_counts_above_chunk_size(spark):
    replicated_df = replicate_rows(
        make_df(spark, "n bigint", [(1,), (4,), (9,)]), "n", "copy", chunk=4
    )
    assert values(replicated_df, "n", "copy") == [
        (n, copy) for n in (1, 4, 9) for copy in range(n)
    ]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(40_000)
    keys = values(with_surrogate_keys(df, "sk", ["id"]), "sk", by="id")
    assert len(set(keys)) == 40_000 and min(keys) >= 0
    assert (
        values(with_surrogate_keys(df.repartition(7), "sk", ["id"]), "sk", by="id")
        == keys
    )


def test_sequential_keys_continue_after_max_existing_key(spark):
    existing_df = with_sequential_keys(
        spark.range(0, 3000, 3).repartition(5), "sk", ["id"]
    )
    assert values(existing_df, "sk", by="id") == list(range(1000))
    new_df = with_sequential_keys(spark.range(3), "sk", ["id"])
    assert values(offset_surrogate_keys(new_df, "sk", existing_df), "sk") == [
        1000,
        1001,
        1002,
    ]
    assert values(offset_surrogate_keys(new_df, "sk", existing_df.limit(0)), "sk") == [
        0,
        1,
        2,
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = make_df(
        spark,
        "k int, n int, v string",
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (None, 5, "x")],
    )
    assert values(get_latest_per_key(df, ["k"], ["n"]), "k", "v") == [
        (None, "x"),
        (1, None),
    ]
    assert values(get_earliest_per_key(df, ["k"], ["n"]), "k", "v") == [
        (None, "x"),
        (1, "old"),
    ]


def test_lookup_table_is_broadcast_only_when_small(spark, request):
    lookup_df = materialize(spark.range(500).selectExpr("id AS code", "id * 2 AS name"))

    def is_broadcast() -> bool:
        with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return "BroadcastHashJoin" in get_physical_plan(
                decode(spark.range(9), "id", lookup_df, name="name")
            )

    assert is_small(lookup_df) and is_broadcast()
    request.getfixturevalue("tiny_tasks")
    assert not is_small(lookup_df) and not is_broadcast()


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    chain_edges = [
        (node + step, f"chain {node}") for node in range(60) for step in (0, 1)
    ]
    hub_edges = [(node, "crowd") for node in range(100, 400)] + [
        (399, "tail"),
        (400, "tail"),
    ]
    singleton_edges = [(900, "own"), (900, "own"), (901, "other")]
    labels_df = find_connected_components(
        materialize(
            make_df(
                spark,
                "node bigint, link string",
                chain_edges + hub_edges + singleton_edges,
            )
        )
    )
    components_df = aggregate(
        labels_df, ["label"], first="min(node)", last="max(node)", members="count(*)"
    )
    assert values(components_df, "first", "last", "members") == [
        (0, 60, 61),
        (100, 400, 301),
    ]


@pytest.mark.parametrize("length", [1, 2, 16, 17])
def test_hierarchy_resolves_chains_and_terminates_on_cycles(spark, length):
    chain = [(node, node - 1, 1) for node in range(length)]
    cycle = [(100, 101, 1), (101, 100, 1), (102, 101, 1)]
    resolved_df = resolve_hierarchy(
        make_df(
            spark,
            "node bigint, parent bigint, w bigint",
            [*chain, *cycle, (200, 200, 1)],
        ),
        ["w"],
    )
    assert values(resolved_df.filter("root IS NULL"), "node") == [100, 101, 102]
    expected = [
        *((node, 0, node, length - node) for node in range(length)),
        (200, 200, 0, 1),
    ]
    assert (
        values(resolved_df.filter("root IS NOT NULL"), "node", "root", "depth", "w")
        == expected
    )


def test_single_edit_pairs_match_brute_force(spark):
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("aé 𝔘", repeat=size)
    ]
    left, right = words[::2], words[::3]

    def is_single_edit(first: str, second: str) -> bool:
        if len(first) == len(second):
            return sum(a != b for a, b in zip(first, second)) == 1
        shorter, longer = sorted((first, second), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs_df = find_single_edit_pairs(
        make_df(spark, "text string", zip(left)),
        make_df(spark, "text string", zip(right)),
    )
    assert sorted(values(pairs_df, "left_text", "right_text")) == sorted(
        pair for pair in product(left, right) if is_single_edit(*pair)
    )


def _brute_force_most_similar(users_by_item: dict[int, set], top_k: int) -> list[tuple]:
    expected = []
    for item in sorted(users_by_item):
        overlaps = {
            other: users_by_item[item] & users_by_item[other]
            for other in users_by_item
            if other != item
        }
        ranked = sorted(
            (-len(overlap) / len(users_by_item[item] | users_by_item[other]), other)
            for other, overlap in overlaps.items()
            if len(overlap) > 1
        )
        expected += [
            (item, rank, other, len(overlaps[other]))
            for rank, (_, other) in enumerate(ranked[:top_k], 1)
        ]
    return expected


def _generate_user_items(spark, num_items: int, items_per_user: list[int]):
    rng = random.Random(3)
    users_by_item = defaultdict(set)
    for user, item_count in enumerate(items_per_user):
        for item in rng.sample(range(num_items), item_count):
            users_by_item[item].add(user)
    return users_by_item, make_df(
        spark,
        "user int, item int",
        [(user, item) for item in users_by_item for user in users_by_item[item]],
    )


@pytest.mark.parametrize(
    ("heavy_user_items", "heavy_users"), [(1000, 99), (12, 99), (1, 99), (4, 2)]
)
def test_similar_items_are_exact_for_any_heavy_user_threshold(
    spark, heavy_user_items, heavy_users
):
    users_by_item, interactions_df = _generate_user_items(
        spark, 60, [60, 55, 30, 20, *(1 + user % 6 for user in range(40))]
    )
    similar_df = find_most_similar_items(
        interactions_df, 3, heavy_user_items=heavy_user_items, heavy_users=heavy_users
    )
    assert values(
        similar_df, "item", "position", "other", "in_common"
    ) == _brute_force_most_similar(users_by_item, 3)


def test_heavy_user_pairs_are_unique_and_distributed_across_partitions(
    spark, monkeypatch
):
    captured_dfs = []
    original_fn = similarity.pairs_of_heavy_users
    monkeypatch.setattr(
        similarity,
        "pairs_of_heavy_users",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    users_by_item, interactions_df = _generate_user_items(
        spark, 200, [100] * 16 + [8] * 150
    )
    similar_df = find_most_similar_items(interactions_df, 5, heavy_user_items=20)
    assert values(
        similar_df, "item", "position", "other", "in_common"
    ) == _brute_force_most_similar(users_by_item, 5)

    pairs = (
        captured_dfs[0]
        .selectExpr(
            "least(item, other)",
            "greatest(item, other)",
            "user",
            "spark_partition_id()",
        )
        .collect()
    )
    assert len({pair[:2] for pair in pairs}) == len(pairs) < 16 * 100 * 99 / 2 / 4
    assert len({partition_id for *_, user, partition_id in pairs if user == 0}) > 2


def test_many_to_many_join_splits_skewed_key_across_partitions(spark):
    left_df = spark.range(1000).selectExpr("id", "if(id < 900, 0, id) AS k")
    right_df = spark.range(890, 910).selectExpr(
        "id AS other", "if(id < 900, 0, id) AS k"
    )
    joined_rows = (
        many_to_many_join(left_df, right_df, "k", 50)
        .selectExpr("id", "other", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in joined_rows) == values(
        left_df.join(right_df, "k"), "id", "other"
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 2


def test_many_to_many_join_partitions_scale_with_output_size_without_skew(spark):
    df = spark.range(2000).selectExpr("id", "id % 200 AS k")
    with with_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        joined_df = many_to_many_join(df, df.withColumnRenamed("id", "other"), "k", 50)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.selectExpr(
                "spark_partition_id()"
            ).collect()
        )
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) <= 2000


def test_min_effective_value_handles_many_overlapping_periods(spark, tiny_tasks):
    rng = random.Random(5)
    start = datetime.date(2020, 1, 1)
    spans = [
        (key, rng.randrange(300), rng.choice([1, 2, 9, 64, None]))
        for key in [1] * 200 + [2] * 5
    ]
    periods = [
        (
            key,
            start + datetime.timedelta(offset),
            days and start + datetime.timedelta(offset + days),
            days or 999 - offset,
        )
        for key, offset, days in spans
    ] + [(1, datetime.date(1600, 1, 1), datetime.date(9999, 12, 31), 5000)]
    lookups = [
        (key, start + datetime.timedelta(days))
        for key in (1, 2, 3)
        for days in range(-3, 400)
    ]
    result_df = get_min_effective_value(
        make_df(spark, "k int, d date", lookups),
        make_df(spark, "k int, valid_from date, valid_until date, v int", periods),
        "k",
        "d",
        "v",
    )
    effective_values = {
        (k, d): [
            v
            for key, valid_from, valid_until, v in periods
            if key == k and valid_from <= d < (valid_until or d.max)
        ]
        for k, d in lookups
    }
    assert values(result_df, "k", "d", "v") == [
        (*lookup, min(candidates))
        for lookup, candidates in effective_values.items()
        if candidates
    ]
