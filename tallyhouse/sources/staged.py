"""Readers for feeds staged as Parquet, with one table per feed containing all batches."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import to_date
from tallyhouse.layout import to_ddl, parse_layout
from tallyhouse.operators.relational import aggregate
from tallyhouse.sources.feeds import (
    CHANGE_COLUMNS,
    CUSTOMER_CONTACT_AND_TAX,
    CUSTOMER_DETAILS,
    DELIMITED_FEEDS,
    FACT_FEEDS,
    PHONE_PARTS,
    PHONES,
    Batch,
)
from tallyhouse.storage.files import Location

_PHONE_TYPE = f"struct<{','.join(f'{part}:string' for part in PHONE_PARTS)}>"

STAGED_TABLES = {
    "static_lines": parse_layout(
        "line_no bigint, batch_no int, file_name string, line string"
    ),
    "finwire_lines": parse_layout("line_no bigint, file_name string, line string"),
    "customer_actions": parse_layout(
        """action_no bigint, action_type string, action_ts timestamp_ntz, c_id bigint, ca_id bigint,
        ca_b_id bigint, body string"""
    ),
    "change_records": {
        **parse_layout(
            """seq_no bigint, batch_no int, feed string, cdc_flag string, c_id bigint, st_id string,
            ca_id bigint, ca_b_id bigint, ca_name string, ca_tax_st int, c_tax_id string"""
        ),
        **CUSTOMER_DETAILS,
        **dict.fromkeys(PHONES, _PHONE_TYPE),
        **CUSTOMER_CONTACT_AND_TAX,
    },
    "hr_employees": DELIMITED_FEEDS["hr_employees"].columns,
    "prospects": {**DELIMITED_FEEDS["prospects"].columns, "batch_no": "int"},
    "trade_history": {"line_no": "bigint", **DELIMITED_FEEDS["trade_history"].columns},
    **{
        name: {**DELIMITED_FEEDS[name].columns, "batch_no": "int", **CHANGE_COLUMNS}
        for name in FACT_FEEDS
    },
}

# Both CDC feeds are stored in the change_records table, distinguished by its feed column.
CHANGE_FEEDS = {"customer_changes": "Customer", "account_changes": "Account"}


class StagedFeeds:
    """Reader for a directory containing a ``<name>.parquet`` for each table in ``STAGED_TABLES``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        """Read a feed's records across all batches."""
        if name in CHANGE_FEEDS:
            return self["change_records"].filter(f"feed = '{CHANGE_FEEDS[name]}'")
        return self.spark.read.schema(to_ddl(STAGED_TABLES[name])).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def batch_dates(self) -> DataFrame:
        """Return one row per batch, with its ``batch_no`` and ``batch_date``."""
        lines_df = self["static_lines"].filter("file_name = 'BatchDate.txt'")
        return aggregate(
            lines_df,
            ["batch_no"],
            batch_date=f"min_by({to_date('trim(line)')}, line_no)",
        )

    def dated(self, name: str) -> DataFrame:
        """Return a feed's records joined with their ``batch_date``."""
        return self[name].join(self.batch_dates().hint("broadcast"), "batch_no")

    @cached_property
    def dates(self) -> dict[int, datetime.date]:
        """Mapping from batch number to batch date."""
        return dict(sorted(self.batch_dates().collect()))

    def batch(self, number: int) -> StagedBatch:
        return StagedBatch(self, number)

    def batches(self) -> list[StagedBatch]:
        """Return all batches, ordered by batch number."""
        return [self.batch(number) for number in self.dates]


class StagedBatch(Batch):
    """A view of the staged tables filtered to a single batch."""

    def __init__(self, feeds: StagedFeeds, number: int):
        self._feeds = feeds
        self.number = number

    @property
    def date(self) -> datetime.date:
        return self._feeds.dates[self.number]

    def feed(self, name: str) -> DataFrame:
        feed_df = self._feeds[name]
        return (
            feed_df.filter(f"batch_no = {self.number}")
            if "batch_no" in feed_df.columns
            else feed_df
        )

    def unreadable(self) -> DataFrame:
        """Return an empty DataFrame, since staged records are already typed and cannot be malformed."""
        return self._feeds.spark.sql(
            "SELECT '' AS file_name, 0L AS line_no, '' AS record WHERE false"
        )

    def delivery(self) -> dict[str, object]:
        return {"staged": Location(self._feeds.spark, self._feeds.data_dir).qualified()}
