"""Tests for keyed reads on partitioned, sorted tables: partition pruning, page skipping and Bloom filters."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from tallyhouse.operators.sieve import BLOOM_FILTER_WORDS_SETTING, BloomFilter
from tallyhouse.session import with_settings
from tallyhouse.storage import keyed_reads
from tallyhouse.storage.arrangement import (
    PAGE_ROWS,
    IDS_PER_RANGE_SETTING,
    StorageLayout,
)
from tallyhouse.storage.keyed_reads import read_among
from tallyhouse.storage.store import TableStore
from tests.helpers import make_df, count_scanned_rows, corrupt_files, values


@pytest.fixture
def draft(spark, tmp_path):
    return TableStore(spark, str(tmp_path)).snapshot().next_draft()


def arrange_by_id_range(ids, ids_per_range):
    with with_settings(ids.sparkSession, {IDS_PER_RANGE_SETTING: str(ids_per_range)}):
        return StorageLayout(["id"]).by_id_range(ids)


def test_lookup_of_old_and_recent_ids_reads_only_matching_range_partitions(
    spark, draft
):
    ids = spark.range(400_000).repartition(3)
    draft.upsert(
        "t",
        ids.selectExpr("id", "'old' AS state"),
        ["id"],
        arrangement=arrange_by_id_range(ids, 2**14),
    )
    draft.upsert(
        "t", spark.range(399_000, 401_000).selectExpr("id", "'new' AS state"), ["id"]
    )
    assert (
        corrupt_files(
            draft.store,
            "t",
            lambda path: not any(
                f"id_range={partition}/" in path for partition in (2, 24)
            ),
        )
        == 23
    )

    result_df = read_among(
        draft, "t", spark.range(40_000, 45_000).union(spark.range(398_500, 400_500))
    )
    assert Counter(values(result_df.filter("id < 45000 OR id >= 398500"), "state")) == {
        "old": 5500,
        "new": 1500,
    }
    assert count_scanned_rows(result_df) < 20_000


def test_point_lookups_scan_about_one_page_per_key(spark, draft):
    df = (
        spark.range(200_000)
        .selectExpr("id % 20000 AS id", "'k' || id % 20000 AS name")
        .coalesce(1)
    )
    for column, data_type, lookup_keys in (
        ("id", "int", [7, 9000, 19_999]),
        ("name", "string", ["k7", "k12000", "k19999"]),
    ):
        draft.append(column, df, StorageLayout([column]))
        result_df = read_among(
            draft, column, make_df(spark, f"{column} {data_type}", zip(lookup_keys))
        )
        assert Counter(values(result_df, column)) == dict.fromkeys(lookup_keys, 10)
        assert count_scanned_rows(result_df) <= 4 * PAGE_ROWS


def test_single_month_read_prunes_other_partitions(spark, draft):
    days = spark.range(1000).selectExpr("id", "DATE'2020-01-01' + int(id) AS day")
    draft.append("t", days, StorageLayout(["id"]).by_month("day"))
    assert draft.read("t").columns == ["id", "day"]
    assert (
        count_scanned_rows(
            draft.read("t").filter("day BETWEEN '2021-02-01' AND '2021-02-28'")
        )
        == 28
    )
    assert (
        corrupt_files(draft.store, "t", lambda path: "month_no=202102" not in path)
        == 32
    )
    assert (
        read_among(
            draft,
            "t",
            spark.sql("SELECT DATE'2021-02-01' AS day"),
            "trunc(day, 'month')",
        ).count()
        == 28
    )


def test_sparse_ids_use_wide_range_partitions(spark, draft):
    ids = spark.range(5000).selectExpr("xxhash64(id) AS id")
    draft.append("t", ids, arrange_by_id_range(ids, 1000))
    assert 8 <= len(list(Path(draft.store.root).glob("t/*/id_range=*"))) <= 36


@pytest.mark.parametrize(
    ("count", "max_cells"), [(0, 9), (5, 9), (700, 10_000), (700, 9)]
)
def test_keyed_read_has_no_false_negatives_for_edge_case_keys(
    spark, draft, monkeypatch, count, max_cells
):
    monkeypatch.setattr(keyed_reads, "_MAX_CELLS", max_cells)
    rng = random.Random(count)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(rng.randrange(-(10**7), 10**7) for _ in range(2000)),
    ]
    names = [
        None,
        "",
        "it's \\ ${x}",
        "\U0001f600",
        "￿",
        *(f"{rng.random()}" for _ in range(2000)),
    ]
    df = make_df(spark, "id bigint, name string", zip(ids, names))
    lookup_df = make_df(spark, "id bigint, name string", list(zip(ids, names))[:count])
    range_layout = arrange_by_id_range(df.select("id"), 100)
    for column, keys, layout in (
        ("id", ids, range_layout),
        ("name", names, StorageLayout(["name"])),
    ):
        draft.append(column, df, layout)
        returned_keys = values(
            read_among(draft, column, lookup_df.select(column)), column
        )
        assert (
            set(keys[:count]) <= set(returned_keys) and len(returned_keys) <= count + 40
        )


def test_bloom_filter_scales_with_key_count_and_is_bypassed_over_capacity(spark):
    for count in (1000, 100_000):
        bloom_filter = BloomFilter(spark.range(count))
        assert count / 4 <= bloom_filter.words <= count / 3
        assert count <= bloom_filter(spark.range(count + 50_000)).count() < count + 500
    with with_settings(spark, {BLOOM_FILTER_WORDS_SETTING: "100"}):
        assert BloomFilter(spark.range(1000)).words == 100
        assert BloomFilter(spark.range(5000))(spark.range(9000)).count() == 9000
