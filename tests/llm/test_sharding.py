"""Tests for the invertible Feistel permutation and shard assignment."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tallyhouse.operators.relational import with_columns, union_all
from tests.helpers import make_df, get_physical_plan, values
from tests.llm.corpora import make_documents, collect_sorted, stored


def test_permutation_is_bijective_and_invertible_across_sizes(spark):
    permutations = [
        FeistelPermutation(size, seed=size)
        for size in (1, 2, 3, 5, 10, 16, 17, 101, 1057)
    ]
    permuted_dfs = (
        with_columns(
            spark.range(perm.size), size=str(perm.size), position=perm.position("id")
        )
        for perm in permutations
    )
    rows = union_all(
        with_columns(df, back=perm.number("position"))
        for df, perm in zip(permuted_dfs, permutations)
    ).collect()
    assert all(row.back == row.id for row in rows)
    assert sorted((row.size, row.position) for row in rows) == sorted(
        (row.size, row.id) for row in rows
    )


def test_permutation_scales_to_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 39)
    ids_df = spark.range(0, permutation.size, 10**9)
    rows = with_columns(
        with_columns(ids_df, position=permutation.position("id")),
        back=permutation.number("position"),
    ).collect()
    assert all(
        row.back == row.id and 0 <= row.position < permutation.size for row in rows
    )


def test_positions_are_uncorrelated_across_adjacent_ids_and_seeds(spark):
    permuted_df = with_columns(
        spark.range(5003),
        one=FeistelPermutation(5003, 1).position("id"),
        other=FeistelPermutation(5003, 2).position("id"),
    )
    ids, seed1_positions, seed2_positions = np.array(
        values(permuted_df, "id", "one", "other")
    ).T
    assert (
        np.abs(
            np.corrcoef(
                [ids, seed1_positions, seed2_positions, np.roll(seed1_positions, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.05
    )
    assert np.mean(np.diff(seed1_positions % 24) == 0) == pytest.approx(
        1 / 24, abs=0.012
    )


def test_report_assigns_balanced_shards_without_python_udfs(spark, sample_dir):
    documents = sorted(stored(sample_dir, "documents"), key=lambda row: row["doc_id"])
    report = document_shards(spark, sample_dir)
    rows = collect_sorted(report)
    assert [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == [
        (
            row["doc_id"],
            len(row["text"].encode()) + 8,
            zlib.crc32(row["text"].encode()),
            "rows",
            None,
        )
        for row in documents
    ]
    positions = values(
        spark.range(len(documents)),
        FeistelPermutation(len(documents)).position("id"),
        by="id",
    )
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 24) for position in positions
    ]
    assert sorted(positions) == [row.row_number for row in rows]
    assert "Python" not in get_physical_plan(
        report
    ) and "Arrow" not in get_physical_plan(report)


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    rows = [(1, "same", "mine")] * 40 + [
        (1, "other", None),
        (None, None, None),
        (2, "", "mine"),
        (3, "x" * 10**6, ""),
    ]
    docs = make_df(spark, "doc_id bigint, text string, original string", rows)
    docs = docs.selectExpr(
        "*",
        "map(1, 2) AS `a.key`",
        *(f"'mine' AS {name}" for name in ("Shard", "position", "id")),
    )
    sharded_dfs = [
        assign_shards(df, 5, seed=9) for df in (docs.coalesce(1), docs.repartition(6))
    ]
    coalesced_rows, repartitioned_rows = (
        df.orderBy("slot", "shard").collect() for df in sharded_dfs
    )
    assert coalesced_rows == repartitioned_rows and Counter(
        row[:3] for row in coalesced_rows
    ) == Counter(rows)
    assert [(row.slot, row.shard) for row in coalesced_rows] == [
        divmod(position, 5) for position in range(len(rows))
    ]
    assert {(row.position, row.id) for row in coalesced_rows} == {("mine", "mine")}
    empty_df = assign_shards(docs.limit(0), 5)
    assert empty_df.dtypes == sharded_dfs[0].dtypes and empty_df.collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    texts = [f"text {i}" for i in range(100)]
    write_shards(make_documents(spark, texts), f"{tmp_path}/shards", 3)
    files_by_shard = (
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(3)
    )
    shards = [
        [row for file in shard_files for row in pq.read_table(file).to_pylist()]
        for shard_files in files_by_shard
    ]
    assert [[row["slot"] for row in rows] for rows in shards] == [
        list(range(size)) for size in (34, 33, 33)
    ]
    assert sorted(row["text"] for rows in shards for row in rows) == sorted(texts)
