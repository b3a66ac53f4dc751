"""Reports on position values, realized gains and customer wealth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.analytics.cash import deduplicate_transactions
from tallyhouse.analytics.market import get_valid_closes
from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_latest_per_key,
    project,
    union_all,
)
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.sources.feeds import DELIVERY_ORDER
from tallyhouse.warehouse.trades import get_latest_records

_AMOUNT_TYPE = "decimal(28,2)"
LONG_TERM_DAYS = 365


def value_positions(
    holding_changes: DataFrame, trade_records: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Aggregate open lots per account and symbol, valued at cost and at the symbol's latest close."""
    lots = get_latest_per_key(
        project(holding_changes, *DELIVERY_ORDER, "hh_after_qty", t_id="hh_h_t_id"),
        ["t_id"],
        DELIVERY_ORDER,
    )
    open_lots = lots.filter("hh_after_qty <> 0").join(
        get_latest_records(
            trade_records,
            "t_trade_price",
            "t_ca_id AS account_id",
            "t_s_symb AS symbol",
        ),
        "t_id",
    )
    positions = aggregate(
        open_lots,
        ["account_id", "symbol"],
        lots="count(*)",
        quantity="sum(hh_after_qty)",
        cost=f"CAST(coalesce(sum(hh_after_qty * t_trade_price), 0) AS {_AMOUNT_TYPE})",
    )
    latest_prices = get_latest_per_key(
        get_valid_closes(quotes), ["symbol"], ["quote_date"]
    )
    return project(
        positions.join(materialize_if_large(latest_prices), "symbol", "left"),
        *positions.columns,
        price_date="quote_date",
        close_price="close_price",
        market_value=f"CAST(quantity * close_price AS {_AMOUNT_TYPE})",
        unrealized_gain=f"CAST(quantity * close_price - cost AS {_AMOUNT_TYPE})",
    )


def compute_yearly_gains(
    holding_changes: DataFrame, trade_records: DataFrame
) -> DataFrame:
    """Compute realized gains per account and year from lot disposals, including short lots."""
    reductions = holding_changes.filter(
        "abs(CAST(hh_after_qty AS bigint)) < abs(CAST(hh_before_qty AS bigint))"
    )
    disposals = project(
        reductions,
        "seq_no",
        "hh_h_t_id",
        "hh_t_id",
        sold="CAST(hh_before_qty AS bigint) - hh_after_qty",
    )
    latest_trades = get_latest_records(
        trade_records, "t_ca_id", "t_trade_price", f"{date_of('t_dts')} AS day"
    )
    priced_trades = materialize_if_large(
        latest_trades.filter("t_trade_price IS NOT NULL")
    )
    opening_trades = project(
        priced_trades, hh_h_t_id="t_id", opening_price="t_trade_price", opened_on="day"
    )
    closing_trades = project(
        priced_trades,
        hh_t_id="t_id",
        closing_price="t_trade_price",
        closed_on="day",
        account_id="t_ca_id",
    )
    gains = with_columns(
        disposals.distinct()
        .join(opening_trades, "hh_h_t_id")
        .join(closing_trades, "hh_t_id"),
        tax_year="year(closed_on)",
        gain="sold * (closing_price - opening_price)",
        is_long_term=f"datediff(closed_on, opened_on) > {LONG_TERM_DAYS}",
    )
    return aggregate(
        gains,
        ["account_id", "tax_year"],
        disposals="count(*)",
        shares="sum(abs(sold))",
        short_term_gain=f"CAST(sum(if(is_long_term, 0, gain)) AS {_AMOUNT_TYPE})",
        long_term_gain=f"CAST(sum(if(is_long_term, gain, 0)) AS {_AMOUNT_TYPE})",
    )


def summarize_wealth(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    positions: DataFrame,
    watches: DataFrame,
) -> DataFrame:
    """Summarize each customer's account counts, cash, market value of ``positions`` and open watches."""
    account_assets = aggregate(
        union_all(
            [
                deduplicate_transactions(transactions),
                project(positions, "account_id", "market_value"),
            ]
        ),
        ["account_id"],
        cash="sum(ct_amt)",
        holdings_value="sum(market_value)",
    )
    customer_assets = aggregate(
        project(
            accounts.filter("is_current"), "account_id", "customer_id", "status"
        ).join(account_assets, "account_id", "left"),
        ["customer_id"],
        accounts="count(*)",
        active_accounts="count_if(status = 'ACTIVE')",
        cash="sum(cash)",
        holdings_value="sum(holdings_value)",
    )
    watch_counts = aggregate(
        watches.filter("removed_date_key IS NULL"),
        ["customer_id"],
        open_watches="count(DISTINCT symbol)",
    )
    current_customers = project(
        customers.filter("is_current"), "customer_id", "status", "tier"
    )
    return project(
        current_customers.join(customer_assets, "customer_id", "left").join(
            watch_counts, "customer_id", "left"
        ),
        *current_customers.columns,
        accounts="coalesce(accounts, 0)",
        active_accounts="coalesce(active_accounts, 0)",
        cash="CAST(coalesce(cash, 0) AS decimal(30,2))",
        holdings_value="CAST(coalesce(holdings_value, 0) AS decimal(30,2))",
        total_wealth="CAST(coalesce(cash, 0) + coalesce(holdings_value, 0) AS decimal(30,2))",
        open_watches="coalesce(open_watches, 0)",
    )
