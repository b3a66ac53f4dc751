"""End-of-day cash balances.

Transactions are pre-aggregated per account and day, so even the busiest account contributes
at most one row per calendar day to the joins and the running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_latest_per_key,
    project,
)
from tallyhouse.operators.versions import join_current_version, join_version_as_of
from tallyhouse.warehouse.accounts import ACCOUNT_REF_COLUMNS
from tallyhouse.warehouse.static import with_date_keys


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute the exact ``day_total`` per account and ``balance_date``, treating null amounts as zero."""
    amounts = project(
        transactions, "ct_amt", account_id="ct_ca_id", balance_date=date_of("ct_dts")
    )
    return aggregate(
        amounts, ["account_id", "balance_date"], day_total="coalesce(sum(ct_amt), 0)"
    )


def build_balances(
    transactions: DataFrame,
    accounts: DataFrame,
    dates: DataFrame,
    *,
    per_version: bool = True,
) -> DataFrame:
    """Build the end-of-day balance for each day with transactions, joined to the account version as of that day.

    The balance resets to zero for each account version, unless ``per_version`` is false.
    """
    daily_totals = join_version_as_of(
        compute_daily_totals(transactions),
        accounts,
        "account_id",
        "balance_date",
        *ACCOUNT_REF_COLUMNS,
    )
    return _with_running_balances(
        with_columns(daily_totals, opening="0"), dates, get_balance_key(per_version)
    )


def closing_balances(balances: DataFrame) -> DataFrame:
    """Return a batch's closing balances, which later batches use as opening balances."""
    return balances.filter("ends_batch AND account_version IS NOT NULL")


def build_incremental_balances(
    latest_balances: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    dates: DataFrame,
    *,
    per_version: bool = True,
) -> DataFrame:
    """Build the balances an incremental batch appends, starting from each account version's latest closing balance.

    A late-arriving transaction gets a new row for its original date; stored rows are never updated.
    """
    key = get_balance_key(per_version)
    order_by = ["batch_no", "balance_date"]
    opening_balances = (
        latest_balances
        if per_version
        else get_latest_per_key(
            project(latest_balances, *key, *order_by, "cash"), key, order_by
        )
    )
    daily_totals = join_current_version(
        compute_daily_totals(transactions), accounts, "account_id", *ACCOUNT_REF_COLUMNS
    )
    return _with_running_balances(
        daily_totals.join(project(opening_balances, *key, opening="cash"), key, "left"),
        dates,
        key,
    )


def get_balance_key(per_version: bool) -> list[str]:
    """Return the columns that the running balance is partitioned by."""
    return ["account_id", "account_version"] if per_version else ["account_id"]


def _with_running_balances(
    daily_totals: DataFrame, dates: DataFrame, key: list[str]
) -> DataFrame:
    """Add running balances. Totals of unmatched accounts are not accumulated, and decimal overflow yields null.

    ``ends_batch`` flags the last balance per key, which is all that the next batch needs.
    """
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY balance_date"
    running_sum = f"sum(day_total) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    balances = with_columns(
        daily_totals,
        cash=f"try_cast(if(account_version IS NULL, day_total, coalesce(opening, 0) + {running_sum}) AS decimal(15,2))",
        day_total="try_cast(day_total AS decimal(15,2))",
        ends_batch=f"lead(balance_date) OVER ({window_spec}) IS NULL",
    )
    return with_date_keys(balances, dates, date_key="balance_date")
