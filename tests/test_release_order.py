"""Tests that a release writes a dimension's valid rows concurrently with validating the tables that reference it."""

from __future__ import annotations

from threading import Event

import pytest

from tallyhouse.quality.release import release_warehouse
from tallyhouse.storage.store import Draft, TableStore


def test_fact_writes_do_not_block_on_customer_dimension_write(
    spark, history, tmp_path, monkeypatch
):
    def blocking_append(draft, name, *args):
        if name == "fact_watches":
            fact_write_started.set()
        if name == "dim_customer":
            wait_results.append(fact_write_started.wait(60))
        return original_append(draft, name, *args)

    fact_write_started = Event()
    wait_results = []
    original_append = Draft.append
    monkeypatch.setattr(Draft, "append", blocking_append)
    release_store = TableStore(spark, str(tmp_path))
    release_warehouse(history.snapshot(), release_store)
    row_counts = [
        release_store.read(name).count()
        for name in ("dim_customer", "quarantined_dim_customer")
    ]
    assert (
        wait_results == [True]
        and sum(row_counts) == history.read("dim_customer").count()
    )


def test_failed_write_does_not_commit_release(spark, history, tmp_path, monkeypatch):
    def failing_append(draft, name, *args):
        if name == "dim_customer":
            raise OSError("disk full")
        return original_append(draft, name, *args)

    original_append = Draft.append
    release_store = TableStore(spark, str(tmp_path))
    monkeypatch.setattr(Draft, "append", failing_append)
    with pytest.raises(OSError, match="disk full"):
        release_warehouse(history.snapshot(), release_store)
    assert release_store.last_version() == 0
