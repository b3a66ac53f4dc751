"""Test that the trade mart can refresh after each batch without blocking later batches."""

from __future__ import annotations

from threading import Event

from tallyhouse.analytics import trade_mart
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.trial import run_trial_load
from tallyhouse.storage.store import TableStore


def test_on_loaded_fires_per_batch_while_later_batches_are_written(spark, sample_dir):
    def on_written(batch_no, step):
        if batch_no == 3:
            wait_results.append(first_batch_loaded.wait(60))

    def on_loaded(snapshot):
        versions.append((snapshot.batch, snapshot.store.last_version()))
        first_batch_loaded.set()

    first_batch_loaded = Event()
    wait_results = []
    versions = []
    options = LoadOptions(on_written=on_written, on_loaded=on_loaded)
    run_trial_load(spark, sample_dir, "start_marker", all_batches=True, options=options)
    assert wait_results == [True] and versions == [(1, 1), (2, 2), (3, 3)]


def test_initial_build_skips_key_lookups(spark, history, tmp_path, monkeypatch):
    monkeypatch.delattr(trade_mart, "read_among")
    mart = TableStore(spark, str(tmp_path))
    assert trade_mart.refresh_trade_mart(mart, history.snapshot())
    trade_count = (
        trade_mart.trade_summary(mart.snapshot())
        .selectExpr("sum(trade_count)")
        .first()[0]
    )
    assert trade_count == history.read("dim_trade").count()
