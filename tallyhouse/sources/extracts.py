"""Read batches of raw source extracts: directories of delimited, XML and fixed-width files."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from dataclasses import asdict
from functools import cached_property, partial
from itertools import count, takewhile
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import (
    with_columns,
    get_earliest_per_key,
    struct_expr,
    union_all,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.actions import read_action_log
from tallyhouse.sources.delimited import ParseResult, read_delimited, read_lines
from tallyhouse.sources.feeds import (
    DELIMITED_FEEDS,
    FACT_FEEDS,
    HISTORICAL_BATCH,
    PHONE_PARTS,
    PHONES,
    Batch,
    Dialect,
)
from tallyhouse.sources.newswire import NEWS_FILE_PATTERN
from tallyhouse.storage.files import Location

BATCH_DATE_FILE = "BatchDate.txt"
ACTION_LOG_FILE = "CustomerMgmt.xml"

# Glob patterns for feeds that are read as raw lines and parsed later by the downstream tables.
_LINE_FILE_PATTERNS = {
    "static_lines": "{{BatchDate,Date,Time,Industry,StatusType,TaxRate,TradeType}.txt,*_audit.csv}",
    "finwire_lines": NEWS_FILE_PATTERN,
}
_COMMON_FEEDS = ("static_lines", "prospects", *FACT_FEEDS)
_HISTORICAL_FEEDS = (
    *_COMMON_FEEDS,
    "finwire_lines",
    "hr_employees",
    "customer_actions",
    "trade_history",
)
_INCREMENTAL_FEEDS = (*_COMMON_FEEDS, "customer_changes", "account_changes")


def get_batch_folder(landing_dir: str, number: int) -> str:
    """Return the path of a batch within the landing directory."""
    return f"{landing_dir.rstrip('/')}/Batch{number}"


def iter_complete_batches(
    spark: SparkSession,
    landing_dir: str,
    start_batch: int = HISTORICAL_BATCH,
    dialect: Dialect = Dialect(),
) -> Iterator[ExtractFolder]:
    """Iterate over landed batches from ``start_batch``, stopping at the first missing or incomplete one."""
    folders = (
        ExtractFolder(spark, get_batch_folder(landing_dir, number), number, dialect)
        for number in count(start_batch)
    )
    return takewhile(ExtractFolder.is_complete, folders)


class ExtractFolder(Batch):
    """A batch directory whose feeds are read on first access and then cached.

    A missing file is an error, since a source system with no data delivers an empty file.
    """

    def __init__(
        self, spark: SparkSession, path: str, number: int, dialect: Dialect = Dialect()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.number = number
        self.dialect = dialect
        self.feed_names = (
            _HISTORICAL_FEEDS if number == HISTORICAL_BATCH else _INCREMENTAL_FEEDS
        )
        self._read: dict[str, ParseResult] = {}
        self._reading = {name: Lock() for name in self.feed_names}

    @cached_property
    def date(self) -> datetime.date:
        return datetime.date.fromisoformat(
            Location(self.spark, self._files(BATCH_DATE_FILE)[0]).read_text().strip()
        )

    def is_complete(self) -> bool:
        """Return whether the batch is complete. The batch date file is written last and acts as the marker."""
        return Location(self.spark, f"{self.path}/{BATCH_DATE_FILE}").exists()

    def feed(self, name: str) -> DataFrame:
        return self.parsed(name).records

    def unreadable(self) -> DataFrame:
        read_jobs = [
            partial(self.parsed, name)
            for name in self.feed_names
            if name not in _LINE_FILE_PATTERNS
        ]
        return union_all(
            result.rejects for result in run_concurrently(self.spark, read_jobs)
        )

    def delivery(self) -> dict[str, object]:
        return {
            "folder": Location(self.spark, self.path).qualified(),
            "dialect": asdict(self.dialect),
        }

    def release(self) -> None:
        self._read.clear()

    def parsed(self, name: str) -> ParseResult:
        """Return a feed's valid and rejected records."""
        with self._reading[name]:
            if name not in self._read:
                self._read[name] = self._read_feed(name)
            return self._read[name]

    def _read_feed(self, name: str) -> ParseResult:
        if name in _LINE_FILE_PATTERNS:
            lines = read_lines(
                self.spark, self._files(_LINE_FILE_PATTERNS[name]), self.dialect
            )
            return ParseResult(
                lines, lines.withColumnRenamed("line", "record").limit(0)
            )
        if name == "customer_actions":
            return read_action_log(self.spark, self._files(ACTION_LOG_FILE))
        records, rejects = self._read_delimited(name)
        if name == "customer_changes":
            phone_exprs = {
                phone: struct_expr(f"{phone}_{part} AS {part}" for part in PHONE_PARTS)
                for phone in PHONES
            }
            records = with_columns(records, **phone_exprs)
        return ParseResult(with_columns(records, batch_no=str(self.number)), rejects)

    def _read_delimited(self, name: str) -> ParseResult:
        feed = DELIMITED_FEEDS[name]
        read = partial(
            read_delimited,
            self.spark,
            self._files(feed.file_name),
            escaped=self.dialect.escaped,
        )
        if name == "prospects":
            return read(feed)
        if name == "hr_employees":
            records, rejects = read(feed, numbered=True)
            return ParseResult(
                get_earliest_per_key(records, ["employee_id"], ["line_no"]), rejects
            )
        if self.number != HISTORICAL_BATCH:
            return read(feed.as_change_feed(), quoted=self.dialect.quoted)
        feed = feed.as_numbered() if self.dialect.numbered else feed
        records, rejects = read(
            feed, quoted=self.dialect.quoted, numbered=not self.dialect.numbered
        )
        return ParseResult(
            with_columns(records, seq_no="line_no", cdc_flag="CAST(NULL AS string)"),
            rejects,
        )

    def _files(self, pattern: str) -> list[str]:
        paths = list(Location(self.spark, f"{self.path}/{pattern}").matches())
        if not paths:
            raise FileNotFoundError(f"Batch {self.number} lacks {self.path}/{pattern}.")
        return paths
