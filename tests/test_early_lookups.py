"""Tests that incremental loads prepare lookups before upstream tables are ready and hash each stored row once."""

from __future__ import annotations

from functools import partial
from threading import Event

from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.historical import HistoricalLoad
from tallyhouse.plans.incremental import IncrementalLoad
from tallyhouse.plans.loading import load_batches
from tallyhouse.session import with_settings
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage import keyed_reads
from tallyhouse.storage.store import TableStore
from tests.helpers import (
    SMALL_TASK_SETTINGS,
    assert_same_rows,
    copy_warehouse,
    get_physical_plan,
    values,
)


def test_account_lookup_runs_concurrently_with_customer_write(
    spark, sample_dir, tmp_path, monkeypatch
):
    def spy_scan_condition(layout, keys):
        if keys.columns == ["account_id"]:
            account_lookup_started.set()
        return original_scan_condition(layout, keys)

    def block_customer_step(batch_no, step):
        if step == "dim_customer":
            wait_results.append(account_lookup_started.wait(60))

    account_lookup_started = Event()
    wait_results = []
    original_scan_condition = keyed_reads.scan_condition
    historical_load, incremental_load = (
        partial(load_cls, only=["dim_account"])
        for load_cls in (HistoricalLoad, IncrementalLoad)
    )
    feeds = StagedFeeds(spark, sample_dir)
    baseline_store = TableStore(spark, str(tmp_path / "whole"))
    load_batches(baseline_store, [feeds.batch(1)], first=historical_load)
    pruned_store = copy_warehouse(baseline_store, tmp_path / "narrowed")
    load_batches(baseline_store, [feeds.batch(2)], later=incremental_load)

    monkeypatch.setattr(keyed_reads, "scan_condition", spy_scan_condition)
    with with_settings(spark, SMALL_TASK_SETTINGS):
        load_batches(
            pruned_store,
            [feeds.batch(2)],
            LoadOptions(on_written=block_customer_step),
            later=incremental_load,
        )
    assert wait_results == [True]
    assert_same_rows(
        pruned_store.read("dim_account").toArrow(),
        baseline_store.read("dim_account").toArrow(),
    )


def test_bloom_filter_hashes_each_row_once(spark):
    filtered_df = BloomFilter(spark.range(5, 8))(spark.range(20))
    assert get_physical_plan(filtered_df).count("xxhash64(") == 1
    assert filtered_df.columns == ["id"] and values(filtered_df, "id") == [5, 6, 7]
