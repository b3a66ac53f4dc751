"""Streams backed by Spark's state store: deduplication, aggregation and a stream-stream join.

Producers resend and backdate rows by weeks, which must not cause data loss or duplicates, so these
streams have no watermark and their state grows with the feed. Start them with the session's
``STATE_STORE_SETTINGS``, which keep the state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.analytics.cash import compute_daily_flows
from tallyhouse.functions.market import closes_trade
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.quality.alerts import TRADE_ALERTS, generate_alerts
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.deliveries import build_micro_batch_writer


def keep_daily_cash_totals(
    transactions: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``daily_cash_totals``: inflows and outflows per account and day. Late rows update their event date."""
    return _build_upsert_writer(
        compute_daily_flows(transactions),
        store,
        "daily_cash_totals",
        ["account_id", "balance_date"],
    )


def keep_trade_lifecycles(history: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``trade_lifecycles``: each trade's status and milestones by event time, regardless of arrival order."""
    events = history.withColumnRenamed("th_t_id", "trade_id")
    # A duplicate event is counted once, but its higher line number can still break a tie for the status.
    deduplicated_events = with_columns(
        events.dropDuplicates(["trade_id", "th_dts", "th_st_id"]), is_first="true"
    )
    lifecycles = aggregate(
        deduplicated_events.unionByName(with_columns(events, is_first="false")),
        ["trade_id"],
        events="count_if(is_first)",
        first_seen_at="min(th_dts)",
        submitted_at="max(th_dts) FILTER (WHERE th_st_id = 'SBMT')",
        closed_at=f"max(th_dts) FILTER (WHERE {closes_trade('th_st_id')})",
        status_code="max_by(th_st_id, struct(th_dts, line_no))",
    )
    return _build_upsert_writer(lifecycles, store, "trade_lifecycles", ["trade_id"])


def log_trade_alerts(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append deduplicated alerts to ``trade_alerts`` for records whose commission or fee exceeds the trade value.

    The rules are applied before deduplication, so the state holds only alerts rather than all records.
    """
    alerts = generate_alerts(
        records,
        TRADE_ALERTS,
        "seq_no",
        "t_id AS trade_id",
        "t_dts AS event_time",
        "batch_no",
    )
    alert_rows = project(
        alerts,
        "seq_no",
        "message_text",
        "trade_id",
        "event_time",
        "batch_no",
        "message_data",
    )
    return _build_append_writer(
        alert_rows.dropDuplicates(["seq_no", "message_text"]), store, "trade_alerts"
    )


def join_holdings_to_trades(
    changes: DataFrame, records: DataFrame, store: TableStore, salts: int = 4
) -> DataStreamWriter:
    """Join each holding change to the completed trade record that caused it, and append to ``holding_trades``.

    Whichever side arrives first is buffered in the state store. A trade's changes are salted across ``salts``
    join keys, and its record is replicated to each. ``salts`` must not change once the stream has run.
    """
    holdings = project(
        changes,
        holding_seq_no="seq_no",
        lot_id="hh_h_t_id",
        trade_id="hh_t_id",
        quantity_change="CAST(hh_after_qty AS bigint) - hh_before_qty",
        salt=f"pmod(hash(seq_no), {salts})",
    ).dropDuplicates(["holding_seq_no"])
    trades = project(
        records.filter("t_st_id = 'CMPT'"),
        trade_seq_no="seq_no",
        trade_id="t_id",
        account_id="t_ca_id",
        symbol="t_s_symb",
        traded_at="t_dts",
        trade_price="t_trade_price",
    ).dropDuplicates(["trade_seq_no"])
    joined = holdings.join(
        project(trades, "*", salt=f"explode(sequence(0, {salts - 1}))"),
        ["trade_id", "salt"],
    )
    holding_trades = project(
        joined,
        "holding_seq_no",
        "trade_seq_no",
        "lot_id",
        *trades.columns[1:],
        "quantity_change",
    )
    return _build_append_writer(holding_trades, store, "holding_trades")


def _build_upsert_writer(
    stream: DataFrame, store: TableStore, table: str, key: list[str]
) -> DataStreamWriter:
    return build_micro_batch_writer(
        stream,
        store,
        lambda batch_df, draft: draft.upsert(table, batch_df, key),
        "update",
    )


def _build_append_writer(
    stream: DataFrame, store: TableStore, table: str
) -> DataStreamWriter:
    return build_micro_batch_writer(
        stream, store, lambda batch_df, draft: draft.append(table, batch_df)
    )
