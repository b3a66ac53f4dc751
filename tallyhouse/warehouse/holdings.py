"""Holdings fact table, which records changes to share lots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import project

_TRADE_ID_COLUMNS = {"trade_id": "hh_h_t_id", "current_trade_id": "hh_t_id"}
_TRADE_LOOKUP_COLUMNS = (
    "sk_customer_id",
    "customer_id",
    "customer_version",
    "sk_account_id",
    "account_id",
    "account_version",
    "sk_security_id",
    "symbol",
    "security_version",
    "sk_company_id",
    "company_id",
    "company_version",
    "close_date_key AS date_key",
    "close_time_key AS time_key",
    "trade_price AS current_price",
)


def build_holdings(
    changes: DataFrame, trades: DataFrame, *, priced_by: str = "trade_id"
) -> DataFrame:
    """Build one row per holding change, with the keys and price of the trade that opened the lot.

    Pass ``priced_by="current_trade_id"`` to take them from the trade that made the change instead.
    """
    holdings = project(
        changes,
        "seq_no",
        "batch_no",
        **_TRADE_ID_COLUMNS,
        current_holding="hh_after_qty",
    )
    return holdings.join(
        project(trades, *_TRADE_LOOKUP_COLUMNS, **{priced_by: "trade_id"}),
        priced_by,
        "left",
    )


def get_referenced_trade_ids(
    changes: DataFrame, priced_by: str = "trade_id"
) -> DataFrame:
    """Return the ``trade_id`` of each trade that ``build_holdings`` will look up."""
    return project(changes, trade_id=_TRADE_ID_COLUMNS[priced_by])
