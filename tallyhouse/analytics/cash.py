"""Cash reports that span account versions, using deduplicated transactions and their event dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.quality.profile import SKETCH_BITS

MONEY = "decimal(25,2)"
_ACCOUNT_WINDOW_SPEC = "PARTITION BY account_id ORDER BY balance_date"


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction, dropping redelivered duplicates."""
    return project(
        transactions,
        "seq_no",
        "ct_amt",
        account_id="ct_ca_id",
        balance_date=date_of("ct_dts"),
    ).distinct()


def compute_daily_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate credits and debits per account and day. ``transactions`` may be a streaming DataFrame."""
    return aggregate(
        deduplicate_transactions(transactions),
        ["account_id", "balance_date"],
        transactions="count(*)",
        credits=f"CAST(sum(greatest(ct_amt, 0)) AS {MONEY})",
        debits=f"CAST(-sum(least(ct_amt, 0)) AS {MONEY})",
        day_total=f"CAST(sum(greatest(ct_amt, 0)) + sum(least(ct_amt, 0)) AS {MONEY})",
    )


def compute_daily_balances(transactions: DataFrame) -> DataFrame:
    """Add the end-of-day ``balance`` to ``compute_daily_flows``. Window partitions have at most one row per day."""
    running_total = (
        f"sum(day_total) OVER ({_ACCOUNT_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    )
    return with_columns(
        compute_daily_flows(transactions), balance=f"CAST({running_total} AS {MONEY})"
    )


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Build one statement per account and month, from the account's first month through the last month in the data.

    A balance is valid until the account's next transaction date. Each validity period is split at month
    boundaries and weighted by its length, so inactive days and months need no input rows of their own.
    """
    reporting_end_date = aggregate(
        transactions, [], day=f"last_day({date_of('max(ct_dts)')})"
    ).scalar()
    balance_periods = with_columns(
        compute_daily_balances(transactions).withColumn(
            "books_close", reporting_end_date
        ),
        stands_through=f"coalesce(lead(balance_date) OVER ({_ACCOUNT_WINDOW_SPEC}) - 1, books_close)",
    )
    monthly_segments = with_columns(
        project(
            balance_periods,
            "*",
            month_start="explode(sequence(trunc(balance_date, 'month'), stands_through, INTERVAL 1 MONTH))",
        ),
        days="datediff(least(stands_through, last_day(month_start)), greatest(balance_date, month_start)) + 1",
    )
    monthly_totals = aggregate(
        monthly_segments,
        ["account_id", "month_start"],
        credits="sum(if(balance_date >= month_start, credits, 0))",
        debits="sum(if(balance_date >= month_start, debits, 0))",
        closing_balance="max_by(balance, balance_date)",
        balance_days="CAST(sum(balance * days) AS decimal(27,2))",
        overdrawn_days="sum(if(balance < 0, days, 0))",
    )
    return project(
        monthly_totals,
        "account_id",
        "month_start",
        opening_balance=f"CAST(closing_balance - credits + debits AS {MONEY})",
        credits=f"CAST(credits AS {MONEY})",
        debits=f"CAST(debits AS {MONEY})",
        closing_balance="closing_balance",
        average_balance=f"CAST(balance_days / day(last_day(month_start)) AS {MONEY})",
        overdrawn_days="CAST(overdrawn_days AS int)",
    )


def build_monthly_activity_sketches(transactions: DataFrame) -> DataFrame:
    """Return each month's transaction count and a mergeable HyperLogLog sketch of its accounts (about 8 kB)."""
    account_months = project(
        transactions, "ct_ca_id", month_start=f"trunc({date_of('ct_dts')}, 'month')"
    )
    return aggregate(
        account_months,
        ["month_start"],
        accounts=f"hll_sketch_agg(ct_ca_id, {SKETCH_BITS})",
        transactions="count(*)",
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month, per year and overall, using only the monthly sketches."""
    measures = {
        "active_accounts": "coalesce(hll_sketch_estimate(hll_union_agg(accounts)), 0)",
        "transactions": "coalesce(sum(transactions), 0)",
    }
    month_expr = "left(CAST(month_start AS string), 7)"
    periods = project(
        sketches, "*", period=f"explode(array({month_expr}, left({month_expr}, 4)))"
    )
    return aggregate(periods, ["period"], **measures).unionByName(
        project(sketches, period="'all'", **measures)
    )
