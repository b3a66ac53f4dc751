"""Point-in-time lookups for individual accounts and securities against the stored fact tables.

Reads are pruned to the files and pages of the requested members and, for quotes, to the required months.
Facts and requests are then aggregated to one row per member and day, so window partitions are bounded by the
number of days, and each member's history is scanned once regardless of how many dates are requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.rolling import DAYS_PER_YEAR, with_trailing_extremes
from tallyhouse.storage.keyed_reads import read_among
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Snapshot, TableStore
from tallyhouse.warehouse.market import SYMBOL_MONTH, get_lookback_months

_MEMBER_WINDOW_SPEC = "PARTITION BY member ORDER BY unix_date(day)"
_CUMULATIVE_WINDOW = f"OVER ({_MEMBER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
_AMOUNT_EXPRESSIONS = {
    "last_amount": "last.amount",
    "highest": "highest",
    "lowest": "lowest",
}


def look_up_history(warehouse: TableStore, requests: DataFrame) -> DataFrame:
    """Return history statistics for each distinct (``kind``, ``member``, ``as_of_date``) request.

    An ``account`` is identified by its id in plain digits, and its history is its balances up to that date. A
    ``security`` is identified by its symbol, and its history is its quotes for the trailing year. The result has the
    ``history_rows`` count, the ``last_date`` and ``last_amount`` (balance or close) by date and then delivery order,
    and the ``highest`` and ``lowest`` balance or price. Unmatched requests get a count of zero and nulls.
    """
    snapshot, requests = warehouse.snapshot(), materialize(
        requests.select("kind", "member", "as_of_date").distinct()
    )

    def filter_requests(kind: str) -> DataFrame:
        return project(
            requests.filter(f"kind = '{kind}'"), "member", day="as_of_date"
        ).dropna()

    history_by_kind = {
        "account": _compute_balance_history(snapshot, filter_requests("account")),
        "security": _compute_quote_history(snapshot, filter_requests("security")),
    }
    results = union_all(
        project(
            daily_stats.filter("is_asked AND history_rows > 0"),
            "history_rows",
            request=f"struct('{kind}' AS kind, member, day AS as_of_date)",
            last_date="last.day",
            **{
                name: f"CAST({expr} AS decimal(15,2))"
                for name, expr in _AMOUNT_EXPRESSIONS.items()
            },
        )
        for kind, daily_stats in history_by_kind.items()
    )
    joined = requests.join(
        results, F.expr("struct(kind, member, as_of_date) = request"), "left"
    )
    return project(
        joined,
        *requests.columns,
        "coalesce(history_rows, 0) AS history_rows",
        "last_date",
        *_AMOUNT_EXPRESSIONS,
    )


def _compute_balance_history(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    account_ids = project(requests, account_id="try_cast(member AS bigint)").dropna()
    balances = project(
        read_among(snapshot, "fact_cash_balances", account_ids),
        member="string(account_id)",
        day="balance_date",
        delivery="batch_no",
        **dict.fromkeys(["amount", "high", "low"], "cash"),
    )
    return with_columns(
        _compute_running_stats(balances, requests),
        highest=f"max(high) {_CUMULATIVE_WINDOW}",
        lowest=f"min(low) {_CUMULATIVE_WINDOW}",
    )


def _compute_quote_history(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    lookback_months = get_lookback_months(requests.toDF("symbol", "quote_date"))
    quotes = project(
        read_among(snapshot, "fact_market_history", lookback_months, *SYMBOL_MONTH),
        member="symbol",
        day="quote_date",
        delivery="struct(batch_no, seq_no)",
        amount="close_price",
        high="day_high",
        low="day_low",
    )
    expired_row_count = f"sum(day_rows) OVER ({_MEMBER_WINDOW_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND {DAYS_PER_YEAR} PRECEDING)"
    daily_stats = with_columns(
        _compute_running_stats(quotes, requests),
        history_rows=f"history_rows - coalesce({expired_row_count}, 0)",
    )
    with_extremes = with_trailing_extremes(daily_stats, "member", "day", "high", "low")
    return with_columns(with_extremes, highest="trailing_high", lowest="trailing_low")


def _compute_running_stats(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the running row count and the ``last`` fact for each member and day that has facts or a request."""
    daily_stats = aggregate(
        union_all([facts, requests]),
        ["member", "day"],
        is_asked="bool_or(delivery IS NULL)",
        day_rows="count(delivery)",
        last="max_by(struct(day, amount), delivery)",
        high="max(high)",
        low="min(low)",
    )
    return with_columns(
        daily_stats,
        history_rows=f"sum(day_rows) {_CUMULATIVE_WINDOW}",
        last=f"last(last, true) {_CUMULATIVE_WINDOW}",
    )
