"""Test that the scan filter for a large key set is built without collecting a bucket per key."""

from __future__ import annotations

from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.keyed_reads import scan_condition


def test_large_key_set_is_not_collected_to_driver(spark, monkeypatch):
    keys_df = spark.range(0, 20_000_000, 100).toDF("trade_id")
    collected_rows = []
    original_collect = type(keys_df).collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(keys_df), "collect", spy_collect)
    condition, key_count = scan_condition(StorageLayout(["trade_id"]), keys_df)

    assert (condition, key_count) == (
        "true AND (trade_id >= 0 AND trade_id <= 19999900)",
        200_000,
    )
    assert len(collected_rows) == 1
