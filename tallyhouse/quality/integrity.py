"""Cross-row and cross-table checks: duplicate keys, orphan keys, inconsistent histories and missing payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.joins import asof_join, decode
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.scan import previous, with_running_aggregates
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.sources.feeds import DELIVERY_ORDER
from tallyhouse.warehouse.trades import get_completed_trades

# The natural key of each feed within a batch. Timestamps are truncated to the second.
NATURAL_KEYS = {
    "trades": ("t_id",),
    "daily_market": ("dm_s_symb", "dm_date"),
    "holding_history": ("hh_h_t_id", "hh_t_id"),
    "watch_history": (
        "w_c_id",
        "w_s_symb",
        "substring_index(CAST(w_dts AS string), '.', 1)",
        "w_action",
    ),
    "prospects": ("agency_id",),
}


def find_duplicate_keys(feed: str, records: DataFrame) -> DataFrame:
    """Find natural keys duplicated within a batch. ``distinct_records = 1`` indicates a redelivered record."""
    key_columns = {
        f"_key{index}": key_expr for index, key_expr in enumerate(NATURAL_KEYS[feed])
    }
    key_counts = aggregate(
        with_columns(records, **key_columns),
        ["batch_no", *key_columns],
        row_count="count(*)",
        distinct_records=(
            "count(DISTINCT seq_no)" if "seq_no" in records.columns else "1L"
        ),
    )
    key_text = f"concat_ws('|', {', '.join(f'CAST({column} AS string)' for column in key_columns)})"
    return key_counts.filter("row_count > 1").selectExpr(
        f"'{feed}' AS feed",
        "batch_no",
        f"{key_text} AS key_text",
        "row_count",
        "distinct_records",
    )


def find_orphan_keys(
    parent_keys: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values missing from the single-column ``parent_keys``, per source named ``table.column``.

    Rows are aggregated per value before the anti join, so a hot key is shuffled only once per task.
    """
    foreign_keys = union_all(
        project(
            df, "batch_no", source_column=f"'{source}'", value=source.partition(".")[2]
        )
        for source, df in sources.items()
    )
    key_counts = aggregate(
        foreign_keys.filter("value IS NOT NULL"),
        ["source_column", "value"],
        row_count="count(*)",
        first_batch_no="min(batch_no)",
    )
    orphans = key_counts.join(
        parent_keys.toDF("value").distinct(), "value", "left_anti"
    )
    return orphans.selectExpr(
        "source_column",
        "CAST(value AS string) AS missing_value",
        "row_count",
        "first_batch_no",
    )


def find_irregular_histories(dimension: str, history: DataFrame, key: str) -> DataFrame:
    """Find dimension members with versions that no as-of lookup can match, due to same-day or backdated changes."""
    counts = {
        "versions": "count(*)",
        "zero_length": "count_if(end_date = effective_date)",
        "reversed": "count_if(end_date < effective_date)",
        "never_in_force": "count_if(superseded_on <= effective_date)",
    }
    members = aggregate(history, [key], **counts).filter("never_in_force > 0")
    return members.selectExpr(
        f"'{dimension}' AS dimension", f"CAST({key} AS string) AS member", *counts
    )


def find_broken_holding_chains(changes: DataFrame) -> DataFrame:
    """Find holding changes whose starting quantity differs from the ending quantity of the lot's previous change."""
    lots = project(
        changes,
        *DELIVERY_ORDER,
        "hh_after_qty",
        lot_id="hh_h_t_id",
        trade_id="hh_t_id",
        stated_before="hh_before_qty",
    )
    with_previous = with_running_aggregates(
        lots,
        ["lot_id"],
        DELIVERY_ORDER,
        previous_seq_no=previous("seq_no"),
        left_over=previous("hh_after_qty"),
    )
    # Duplicates of a change are adjacent, so every copy after the first has previous_seq_no = seq_no.
    deduplicated = with_previous.filter(
        "previous_seq_no IS DISTINCT FROM seq_no"
    ).selectExpr(
        "seq_no",
        "batch_no",
        "lot_id",
        "trade_id",
        "previous_seq_no",
        "coalesce(left_over, 0) AS expected_before",
        "stated_before",
    )
    return deduplicated.filter("stated_before <> expected_before")


def match_settlements(
    records: DataFrame,
    transactions: DataFrame,
    trade_types: DataFrame,
    due_days: int = 3,
    max_wait_days: int = 30,
) -> DataFrame:
    """Match each completed trade to its payment and classify the settlement as on time, late or missing.

    Payments have no trade ID, so a trade matches the next payment of the expected amount on its account.
    """
    trades = get_completed_trades(
        records, "t_ca_id", "t_tt_id", "t_qty", "t_chrg", "t_comm", "t_tax"
    )
    charges = "coalesce(t_chrg, 0) + coalesce(t_comm, 0) + coalesce(t_tax, 0)"
    expected_payments = project(
        decode(trades, "t_tt_id", trade_types, is_sell="is_sell"),
        trade_id="t_id",
        account_id="t_ca_id",
        expected_amount=f"CAST(if(is_sell = 1, t_trade_price, -t_trade_price) * t_qty - ({charges}) AS decimal(20,2))",
        moment="t_dts",
    )
    payments = project(
        transactions,
        account_id="ct_ca_id",
        expected_amount="CAST(ct_amt AS decimal(20,2))",
        moment="ct_dts",
        paid_at="ct_dts",
    )
    matched = asof_join(
        materialize_if_large(expected_payments),
        payments,
        ["account_id", "expected_amount"],
        ["moment"],
        forward=True,
    )

    def is_paid_within(days: int) -> str:
        return f"{seconds_between('moment', 'paid_at')} <= {days * SECONDS_PER_DAY}"

    return project(
        matched,
        "trade_id",
        "account_id",
        "expected_amount",
        settled_at=f"if({is_paid_within(max_wait_days)}, paid_at, NULL)",
        outcome=f"""CASE WHEN {is_paid_within(due_days)} THEN 'on_time'
                         WHEN {is_paid_within(max_wait_days)} THEN 'late' ELSE 'missing' END""",
    )
