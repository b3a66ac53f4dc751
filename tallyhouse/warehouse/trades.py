"""Trade dimension: one row per trade, updated by incremental batches until the trade closes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.functions.market import MARKET_ORDER_TYPES, closes_trade, opens_trade
from tallyhouse.operators.joins import decode
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_earliest_per_key,
    get_latest_per_key,
    project,
    struct_expr,
)
from tallyhouse.operators.versions import join_current_version, join_version_as_of
from tallyhouse.sources.feeds import DELIVERY_ORDER
from tallyhouse.warehouse.accounts import ACCOUNT_REF_COLUMNS
from tallyhouse.warehouse.companies import SECURITY_REF_COLUMNS
from tallyhouse.warehouse.static import with_date_keys, with_time_keys
from tallyhouse.warehouse.tables import TABLES

_ACCOUNT_AND_BROKER_REF_COLUMNS = (*ACCOUNT_REF_COLUMNS, "sk_broker_id", "broker_id")

# Trade state columns. Each source record contains a full snapshot of them.
_STATE_COLUMNS = (
    "batch_no",
    "t_st_id AS status_code",
    "t_tt_id AS type_code",
    "CASE t_is_cash WHEN '1' THEN true WHEN '0' THEN false END AS cash_flag",
    "t_qty AS quantity",
    "t_bid_price AS bid_price",
    "t_exec_name AS executed_by",
    "t_trade_price AS trade_price",
    "t_chrg AS fee",
    "t_comm AS commission",
    "t_tax AS tax",
)
_CLOSE_KEY_COLUMNS = ("close_date_key", "close_time_key")
_IMMUTABLE_COLUMNS = (
    "create_date_key",
    "create_time_key",
    "symbol",
    "security_version",
    "company_id",
    "company_version",
    "account_id",
    "account_version",
    "customer_id",
    "customer_version",
    "broker_id",
    *TABLES["dim_trade"].internal,
)


class TradeLookups(NamedTuple):
    """Dimension and code tables referenced by a trade."""

    dim_security: DataFrame
    dim_account: DataFrame
    status_type: DataFrame
    trade_type: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``t_id``, ``batch_no`` and ``columns`` from each trade's latest record in delivery order."""
    return get_latest_per_key(
        project(records, "t_id", *DELIVERY_ORDER, *columns), ["t_id"], DELIVERY_ORDER
    ).drop("seq_no")


def get_completed_trades(records: DataFrame, *columns: str) -> DataFrame:
    """Return each trade's latest record, including its timestamp and price, if it is completed and has a price."""
    latest_records = get_latest_records(
        records, "t_st_id", "t_dts", "t_trade_price", *columns
    )
    return latest_records.filter("t_st_id = 'CMPT' AND t_trade_price IS NOT NULL")


def build_initial_trade_states(records: DataFrame, history: DataFrame) -> DataFrame:
    """Build one row per trade in the initial batch that has a status history, with its status timestamps.

    The history is evaluated in file order, and duplicate trade records resolve to the first one. The history
    is aggregated to one row per trade before the join; the trade type then determines the creation time.
    """

    def last_timestamp_expr(condition: str) -> str:
        return f"max_by(th_dts, line_no) FILTER (WHERE {condition})"

    status_timestamps = aggregate(
        history.withColumnRenamed("th_t_id", "trade_id"),
        ["trade_id"],
        first_day=date_of("min_by(th_dts, line_no)"),
        pending_at=last_timestamp_expr("th_st_id = 'PNDG'"),
        pending_or_submitted_at=last_timestamp_expr("th_st_id IN ('PNDG', 'SBMT')"),
        closed_at=last_timestamp_expr(closes_trade("th_st_id")),
    )
    trade_records = project(
        records,
        "seq_no",
        *_STATE_COLUMNS,
        trade_id="t_id",
        symbol="t_s_symb",
        account_id="t_ca_id",
    )
    return with_columns(
        get_earliest_per_key(trade_records, ["trade_id"], ["seq_no"]).join(
            status_timestamps, "trade_id"
        ),
        created_at=f"if(type_code IN {MARKET_ORDER_TYPES}, pending_or_submitted_at, pending_at)",
    )


def build_incremental_trade_states(events: DataFrame) -> DataFrame:
    """Aggregate incremental events per trade, taking the symbol and account from the first event and the state from the last."""
    order_expr = struct_expr(DELIVERY_ORDER)
    aggregated_events = aggregate(
        events.withColumnRenamed("t_id", "trade_id"),
        ["trade_id"],
        _first=f"min_by(struct(t_s_symb AS symbol, t_ca_id AS account_id, batch_no AS first_batch_no), {order_expr})",
        _last=f"max_by({struct_expr(_STATE_COLUMNS)}, {order_expr})",
        created_at=f"max_by(t_dts, {order_expr}) FILTER (WHERE {opens_trade('t_st_id', 't_tt_id')})",
        closed_at=f"max_by(t_dts, {order_expr}) FILTER (WHERE {closes_trade('t_st_id')})",
    )
    return project(
        aggregated_events, "trade_id", "created_at", "closed_at", "_first.*", "_last.*"
    )


def build_trades(
    records: DataFrame, history: DataFrame, lookups: TradeLookups
) -> DataFrame:
    """Build the trade dimension for the initial batch, joining dimension versions as of each trade's first status date."""
    trades = join_version_as_of(
        build_initial_trade_states(records, history),
        lookups.dim_security,
        "symbol",
        "first_day",
        *SECURITY_REF_COLUMNS,
    )
    trades = join_version_as_of(
        trades,
        lookups.dim_account,
        "account_id",
        "first_day",
        *_ACCOUNT_AND_BROKER_REF_COLUMNS,
    )
    return _with_names_and_time_keys(trades, lookups)


def upsert_trades(
    stored_trades: DataFrame, events: DataFrame, lookups: TradeLookups
) -> DataFrame:
    """Return the updated row for each trade that has events in an incremental batch.

    A completion or cancellation event sets the close keys. New trades reference the current
    dimension versions; stored trades keep their existing references.
    """
    previous_state = project(
        stored_trades,
        "trade_id",
        _stored=struct_expr([*_IMMUTABLE_COLUMNS, *_CLOSE_KEY_COLUMNS]),
    )
    trades = build_incremental_trade_states(events).join(
        previous_state, "trade_id", "left"
    )
    trades = join_current_version(
        trades, lookups.dim_security, "symbol", *SECURITY_REF_COLUMNS
    )
    trades = join_current_version(
        trades, lookups.dim_account, "account_id", *_ACCOUNT_AND_BROKER_REF_COLUMNS
    )
    return with_columns(
        _with_names_and_time_keys(trades, lookups),
        **{
            column: f"if(_stored IS NULL, {column}, _stored.{column})"
            for column in _IMMUTABLE_COLUMNS
        },
        **{
            column: f"if(closed_at IS NULL, _stored.{column}, {column})"
            for column in _CLOSE_KEY_COLUMNS
        },
    )


def _with_names_and_time_keys(trades: DataFrame, lookups: TradeLookups) -> DataFrame:
    trades = decode(trades, "status_code", lookups.status_type, status="name")
    trades = decode(trades, "type_code", lookups.trade_type, trade_type="name")
    trades = with_date_keys(
        trades,
        lookups.dim_date,
        create_date_key=date_of("created_at"),
        close_date_key=date_of("closed_at"),
    )
    return with_time_keys(
        trades,
        lookups.dim_time,
        create_time_key="created_at",
        close_time_key="closed_at",
    )
