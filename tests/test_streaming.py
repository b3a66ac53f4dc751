"""Tests for the streaming jobs on small deliveries, covering a restart after each one and replay after a crash."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.session import with_settings
from tallyhouse.sources.staged import STAGED_TABLES
from tallyhouse.storage.store import Draft, TableStore
from tallyhouse.streaming import merges, stateful
from tallyhouse.streaming.deliveries import run_available_now, read_feed_stream
from tests.helpers import (
    make_arrow_table,
    backdate_file,
    parse_date,
    make_df,
    moment,
    values,
)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamHarness:
    """Test harness that runs a streaming job with one landing directory per input feed."""

    def __init__(self, spark, folder, job, table: str, *feeds: str):
        self.store = TableStore(spark, str(folder / "store"))
        self.job = job
        self.table = table
        self.landings = {feed: folder / feed for feed in feeds}
        self.deliveries = 0

    def deliver(self, *feed_rows: list):
        """Write rows for each feed, run the job on all available data, and return the output table.

        Each delivery's files are backdated to 60 days before those of the previous delivery.
        """
        self.deliveries += 1
        for (feed, landing_dir), rows in zip(self.landings.items(), feed_rows):
            landing_dir.mkdir(exist_ok=True)
            pyarrow.parquet.write_table(
                make_arrow_table(STAGED_TABLES[feed], rows),
                landing_dir / f"{self.deliveries}.parquet",
            )
            backdate_file(
                landing_dir / f"{self.deliveries}.parquet", days=60 * self.deliveries
            )
        streams = (
            read_feed_stream(self.store.spark, feed, str(landing_dir))
            for feed, landing_dir in self.landings.items()
        )
        run_available_now(self.job(*streams, self.store))
        return self.store.read(self.table)


def _make_payment(seq_no: int, date: str, amount: int | None) -> dict:
    return {
        "seq_no": seq_no,
        "ct_ca_id": 1,
        "ct_dts": moment(date),
        "ct_amt": amount and Decimal(amount),
    }


@pytest.mark.parametrize("after_commit", [False, True])
def test_cash_totals_count_each_row_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_commit
):
    original_commit = Draft.commit

    def failing_commit(draft: Draft) -> None:
        if after_commit:
            original_commit(draft)
        raise ConnectionError

    harness = StreamHarness(
        spark,
        tmp_path,
        stateful.keep_daily_cash_totals,
        "daily_cash_totals",
        "cash_transactions",
    )
    harness.deliver(
        [_make_payment(1, "2022-01-02", 10), _make_payment(1, "2022-01-02", 10)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", failing_commit)
        harness.deliver(
            [_make_payment(2, "2022-01-02", -3), _make_payment(3, "2020-01-01", None)]
        )
    totals_df = harness.deliver(
        [
            _make_payment(1, "2022-01-02", 10),
            _make_payment(2, "2022-01-02", -3),
            _make_payment(4, "2022-01-02", 1),
        ]
    )
    assert values(
        totals_df, "transactions", "credits", "debits", "day_total", by="balance_date"
    ) == [(1, 0, 0, 0), (3, 11, 3, 8)]


def test_duplicate_event_counts_once_but_can_break_timestamp_tie(spark, tmp_path):
    early_ts = moment("2022-01-01")
    late_ts = moment("2022-01-02")
    harness = StreamHarness(
        spark,
        tmp_path,
        stateful.keep_trade_lifecycles,
        "trade_lifecycles",
        "trade_history",
    )
    assert values(
        harness.deliver([(1, 7, late_ts, "CMPT"), (2, 7, late_ts, "SBMT")]),
        "status_code",
    ) == ["SBMT"]
    trades_df = harness.deliver([(3, 7, late_ts, "CMPT"), (4, 7, early_ts, "PNDG")])
    assert values(trades_df, *trades_df.columns) == [
        (7, 3, early_ts, late_ts, late_ts, "CMPT")
    ]


def test_redelivered_record_does_not_duplicate_alert(spark, tmp_path):
    record = {
        "seq_no": 1,
        "t_id": 7,
        "t_qty": 2,
        "t_trade_price": Decimal(10),
        "t_comm": Decimal("20.01"),
        "t_chrg": Decimal(20),
    }
    harness = StreamHarness(
        spark, tmp_path, stateful.log_trade_alerts, "trade_alerts", "trades"
    )
    harness.deliver([record, {**record, "seq_no": 2, "t_trade_price": None}])
    alerts_df = harness.deliver([record, {**record, "seq_no": 3}])
    assert values(alerts_df, "seq_no", "message_data") == [
        (seq_no, "T_ID = 7, T_COMM = 20.01") for seq_no in (1, 3)
    ]


def test_holdings_join_trades_regardless_of_arrival_order(spark, tmp_path):
    def make_holding_change(seq_no: int, trade_id: int) -> dict:
        return {
            "seq_no": seq_no,
            "hh_t_id": trade_id,
            "hh_before_qty": 5,
            "hh_after_qty": 2,
        }

    def make_trade(seq_no: int, trade_id: int, status: str = "CMPT") -> dict:
        return {"seq_no": seq_no, "t_id": trade_id, "t_st_id": status}

    harness = StreamHarness(
        spark,
        tmp_path,
        stateful.join_holdings_to_trades,
        "holding_trades",
        "holding_history",
        "trades",
    )
    assert harness.deliver(
        [make_holding_change(1, 7)], [make_trade(10, 8), make_trade(11, 7, "PNDG")]
    ).isEmpty()
    joined_df = harness.deliver(
        [
            make_holding_change(1, 7),
            make_holding_change(2, 8),
            make_holding_change(3, 9),
        ],
        [make_trade(10, 8), make_trade(12, 7), make_trade(13, 7)],
    )
    assert values(joined_df, "holding_seq_no", "trade_seq_no", "quantity_change") == [
        (1, 12, -3),
        (1, 13, -3),
        (2, 10, -3),
    ]


def test_updates_and_deactivations_apply_to_accounts_from_earlier_deliveries(
    spark, tmp_path
):
    def make_action(
        seq_no: int,
        action_type: str,
        customer_id: int,
        account_id: int | None,
        broker_id: int | None = None,
        body: str | None = None,
    ):
        return (
            seq_no,
            action_type,
            moment(f"2022-01-{seq_no:02}"),
            customer_id,
            account_id,
            broker_id,
            body,
        )

    job = partial(
        merges.keep_account_versions,
        brokers=make_df(spark, "broker_id bigint, sk_broker_id bigint", [(5, 0)]),
    )
    harness = StreamHarness(
        spark, tmp_path, job, "account_versions", "customer_actions"
    )
    harness.deliver(
        [
            make_action(
                1, "NEW", 1, 10, 5, '<Customer><Account CA_TAX_ST="2"/></Customer>'
            ),
            make_action(2, "NEW", 2, 20, 6),
        ]
    )
    harness.deliver([make_action(3, "UPDACCT", 2, 10)])
    versions_df = harness.deliver(
        [make_action(5, "ADDACCT", 1, 11), make_action(4, "INACT", 1, None)]
    )
    assert values(
        versions_df,
        "account_id",
        "version",
        "customer_id",
        "broker_id",
        "tax_status",
        "status",
        "is_current",
    ) == [
        (10, 1, 1, 5, 2, "ACTIVE", False),
        (10, 2, 1, 5, 2, "ACTIVE", False),
        (10, 3, 1, 5, 2, "INACTIVE", True),
        (11, 1, 1, None, None, "ACTIVE", True),
        (20, 1, 2, None, None, "ACTIVE", True),
    ]


def test_cancellation_removes_watches_when_events_arrive_out_of_order(spark, tmp_path):
    def make_event(seq_no: int, symbol: str, action: str) -> tuple:
        return (1, symbol, moment(f"2022-01-{seq_no:02}"), action, 1, None, seq_no)

    harness = StreamHarness(
        spark, tmp_path, merges.keep_open_watches, "open_watches", "watch_history"
    )
    assert values(
        harness.deliver(
            [
                make_event(5, "A", "CNCL"),
                make_event(1, "B", "ACTV"),
                make_event(7, "A", "ACTV"),
            ]
        ),
        "symbol",
    ) == ["A", "B"]
    watches_df = harness.deliver(
        [
            make_event(4, "A", "ACTV"),
            make_event(6, "A", "ACTV"),
            make_event(7, "A", "ACTV"),
            make_event(2, "B", "CNCL"),
        ]
    )
    assert values(watches_df, "symbol", "open_watches", "watching_since") == [
        ("A", 2, moment("2022-01-06"))
    ]


def test_corrected_quote_recomputes_52_week_range(spark, tmp_path):
    def make_quote(seq_no: int, date: str, price: int) -> tuple:
        return (parse_date(date), "A", *[Decimal(price)] * 3, 0, 1, None, seq_no)

    harness = StreamHarness(
        spark, tmp_path, merges.keep_yearly_ranges, "yearly_ranges", "daily_market"
    )
    initial_df = harness.deliver(
        [
            make_quote(1, "2021-01-01", 1),
            make_quote(2, "2021-01-02", 7),
            make_quote(5, "2021-06-01", 90),
        ]
    )
    assert values(initial_df, "high_52w", "low_52w") == [(90, 1)]
    ranges_df = harness.deliver(
        [
            make_quote(6, "2021-06-01", 6),
            make_quote(4, "2021-06-01", 80),
            make_quote(7, "2022-01-01", 7),
        ]
    )
    assert values(ranges_df, *ranges_df.columns) == [
        (
            "A",
            parse_date("2022-01-01"),
            7,
            7,
            parse_date("2021-01-02"),
            6,
            parse_date("2021-06-01"),
        )
    ]
