"""Source-to-target reconciliation: verify that every source row is accounted for in the warehouse.

The functions here count each source's rows by load outcome. Both sides are aggregated to counts per key
before they are compared, so duplicate rows and hot keys cannot cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.sources.feeds import DELIVERY_ORDER, HISTORICAL_BATCH
from tallyhouse.sources.newswire import RECORD_TYPE
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.store import Snapshot, TableStore
from tallyhouse.warehouse import companies
from tallyhouse.warehouse.accounts import IS_ACCOUNT_ACTION, account_versions
from tallyhouse.warehouse.brokers import IS_BROKER
from tallyhouse.warehouse.customers import IS_CUSTOMER_ACTION, build_customer_versions

_ROW_OUTCOMES = ("inserted", "merged", "unmatched", "skipped")
_IS_FIRST_BATCH = f"batch_no = {HISTORICAL_BATCH}"


def reconcile_row_counts(feeds: StagedFeeds, warehouse: TableStore) -> DataFrame:
    """Count the rows ``received`` per source and batch, including duplicates, and break them down by outcome.

    A row is ``inserted`` if it created a target row, and ``merged`` if it was merged into one created by
    another row. It is ``unmatched`` if its matching record never arrived, and ``skipped`` if the load rules
    exclude it. It is ``lost`` if its expected result is missing from the warehouse.
    """
    historical = warehouse.after_batch(HISTORICAL_BATCH)
    final = warehouse.snapshot()
    outcomes_by_source = {
        "hr_employees": _reconcile_employees(feeds["hr_employees"], historical),
        "customer_actions": _reconcile_actions(feeds["customer_actions"], final),
        "change_records": _reconcile_changes(feeds["change_records"], final),
        "finwire_lines": _reconcile_news(feeds["finwire_lines"], final),
        "prospects": _reconcile_prospects(feeds["prospects"], final),
        "trades": _reconcile_trades(feeds["trades"], feeds["trade_history"], final),
        "trade_history": _reconcile_trade_history(
            feeds["trades"], feeds["trade_history"], historical
        ),
        "holding_history": [
            _reconcile_one_to_one(
                feeds["holding_history"], final.read("fact_holdings"), *DELIVERY_ORDER
            )
        ],
        "cash_transactions": _reconcile_cash_transactions(
            feeds["cash_transactions"], final
        ),
        "daily_market": [
            _reconcile_one_to_one(
                feeds["daily_market"],
                final.read("fact_market_history"),
                *DELIVERY_ORDER,
            )
        ],
        "watch_history": _reconcile_watch_events(feeds["watch_history"], final),
    }
    outcome_counts = [
        _select_outcome_counts(source, df)
        for source, outcome_dfs in outcomes_by_source.items()
        for df in (with_columns(feeds[source], received="1"), *outcome_dfs)
    ]
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in ("received", *_ROW_OUTCOMES)
    }
    return with_columns(
        aggregate(union_all(outcome_counts), ["source", "batch_no"], **totals),
        lost=" - ".join(totals),
    )


def _select_outcome_counts(source: str, df: DataFrame) -> DataFrame:
    counts = {
        name: f"bigint({name})"
        for name in ("received", *_ROW_OUTCOMES)
        if name in df.columns
    }
    batch_no = "batch_no" if "batch_no" in df.columns else str(HISTORICAL_BATCH)
    return project(df, source=f"'{source}'", batch_no=batch_no, **counts)


def _count_by_key(key: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Count the rows per key in each named DataFrame, using a single shuffle."""
    tagged = union_all(
        project(df, *key, _side=str(index))
        for index, df in enumerate(named_dfs.values())
    )
    return aggregate(
        tagged,
        key,
        **{name: f"count_if(_side = {index})" for index, name in enumerate(named_dfs)},
    )


def _compare_counts(source_df: DataFrame, stored: DataFrame, *key: str) -> DataFrame:
    """Return the source (``sent``) and target (``stored``) row counts for each key in ``source_df``."""
    return _count_by_key(key, sent=source_df, stored=stored).filter("sent > 0")


def _reconcile_one_to_one(
    source_df: DataFrame, stored: DataFrame, *key: str
) -> DataFrame:
    return with_columns(
        _compare_counts(source_df, stored, *key), inserted="least(sent, stored)"
    )


def _get_skipped_rows(df: DataFrame, load_condition: str) -> DataFrame:
    return with_columns(df.filter(f"({load_condition}) IS NOT TRUE"), skipped="1")


def _reconcile_employees(employees: DataFrame, stored: Snapshot) -> list[DataFrame]:
    brokers = project(employees.filter(IS_BROKER), broker_id="employee_id")
    return [
        _reconcile_one_to_one(brokers, stored.read("dim_broker"), "broker_id"),
        _get_skipped_rows(employees, IS_BROKER),
    ]


def _reconcile_actions(actions: DataFrame, stored: Snapshot) -> list[DataFrame]:
    """Count an action as inserted only if every dimension version it produces is stored."""
    expected_versions = {
        "customer": build_customer_versions(actions, ()),
        "account": account_versions(actions, described=False),
    }
    version_checks = []
    for dimension, versions in expected_versions.items():
        key = [f"{dimension}_id", "version"]
        stored_versions = project(
            stored.read(f"dim_{dimension}").filter(_IS_FIRST_BATCH),
            *key,
            is_held="true",
        )
        version_checks.append(
            versions.join(stored_versions, key, "left").select("action_no", "is_held")
        )
    inserted = aggregate(
        union_all(version_checks), ["action_no"], inserted="count(is_held) = count(*)"
    )
    return [
        inserted,
        _get_skipped_rows(actions, f"{IS_CUSTOMER_ACTION} OR {IS_ACCOUNT_ACTION}"),
    ]


def _reconcile_changes(records: DataFrame, stored: Snapshot) -> list[DataFrame]:
    is_customer_change = "feed = 'Customer'"
    is_account_change = "feed = 'Account' AND ca_id IS NOT NULL"
    changes = with_columns(records, customer_id="c_id", account_id="ca_id")
    return [
        _reconcile_one_to_one(
            changes.filter(is_customer_change),
            stored.read("dim_customer"),
            "batch_no",
            "customer_id",
        ),
        _reconcile_one_to_one(
            changes.filter(is_account_change),
            stored.read("dim_account"),
            "batch_no",
            "account_id",
        ),
        _get_skipped_rows(records, f"{is_customer_change} OR {is_account_change}"),
    ]


def _reconcile_news(lines: DataFrame, stored: Snapshot) -> list[DataFrame]:
    filings = lines.filter(f"{RECORD_TYPE} = 'FIN' AND {companies.IS_VALID_RECORD}")
    return [
        _reconcile_one_to_one(
            companies.parse_valid_companies(lines),
            stored.read("dim_company"),
            "company_id",
        ),
        _reconcile_one_to_one(
            companies.parse_security_changes(lines),
            stored.read("dim_security"),
            "symbol",
        ),
        _reconcile_one_to_one(filings, stored.read("financial"), "line_no"),
        _get_skipped_rows(lines, companies.IS_VALID_RECORD),
    ]


def _reconcile_prospects(prospects: DataFrame, stored: Snapshot) -> list[DataFrame]:
    """Check that each prospect was stored by the end of its batch, regardless of later updates, and still exists."""
    source_counts = aggregate(prospects, ["agency_id", "batch_no"], sent="count(*)")
    first_stored_batches = aggregate(
        stored.read_ever_stored("prospect"), ["agency_id"], stored_by="min(batch_no)"
    )
    matched = source_counts.join(
        first_stored_batches.join(stored.read("prospect"), "agency_id", "left_semi"),
        "agency_id",
    )
    return [
        _split_inserts_and_merges(matched.filter("stored_by <= batch_no"), "agency_id")
    ]


def _reconcile_trades(
    records: DataFrame, history: DataFrame, stored: Snapshot
) -> list[DataFrame]:
    """Check that each record's batch wrote the trade and that the current row is from that batch or a later one."""
    counts = _count_by_key(
        ["t_id", "batch_no"],
        sent=records,
        events=project(
            history.dropna(subset="th_t_id"),
            t_id="th_t_id",
            batch_no=str(HISTORICAL_BATCH),
        ),
        written=project(
            stored.read_ever_stored("dim_trade").dropna(subset="trade_id"),
            "batch_no",
            t_id="trade_id",
        ),
        standing=project(stored.read("dim_trade"), "batch_no", t_id="trade_id"),
    )
    is_unmatched = f"{_IS_FIRST_BATCH} AND events = 0"
    trade_window = "OVER (PARTITION BY t_id)"
    current_row_batch = f"max(if(standing > 0, batch_no, NULL)) {trade_window}"
    flagged = with_columns(
        counts,
        is_held=f"sent > 0 AND NOT ({is_unmatched}) AND written > 0 AND batch_no <= {current_row_batch}",
    )
    with_inserts = with_columns(
        flagged,
        inserted=f"int(batch_no = min(if(is_held, batch_no, NULL)) {trade_window})",
    )
    outcomes = with_columns(
        with_inserts,
        merged="if(is_held, sent - inserted, 0)",
        unmatched=f"if({is_unmatched}, sent, 0)",
    )
    return [outcomes.filter("sent > 0")]


def _split_inserts_and_merges(counts: DataFrame, key: str) -> DataFrame:
    """Split the ``sent`` counts: one row from each key's earliest batch is ``inserted``, the rest are ``merged``."""
    with_inserts = with_columns(
        counts, inserted=f"int(batch_no = min(batch_no) OVER (PARTITION BY {key}))"
    )
    return with_columns(with_inserts, merged="sent - inserted")


def _reconcile_trade_history(
    records: DataFrame, history: DataFrame, first: Snapshot
) -> list[DataFrame]:
    counts = _count_by_key(
        ["trade_id"],
        sent=project(history, trade_id="th_t_id"),
        stored=first.read("dim_trade"),
        records=project(
            records.filter(f"{_IS_FIRST_BATCH} AND t_id IS NOT NULL"), trade_id="t_id"
        ),
    )
    return [
        with_columns(
            counts.filter("sent > 0"),
            merged="if(stored > 0, sent, 0)",
            unmatched="if(records = 0, sent, 0)",
        )
    ]


def _reconcile_cash_transactions(
    transactions: DataFrame, stored: Snapshot
) -> list[DataFrame]:
    balance_keys = project(
        transactions, "batch_no", account_id="ct_ca_id", balance_date=date_of("ct_dts")
    )
    matched = _compare_counts(
        balance_keys, stored.read("fact_cash_balances"), *balance_keys.columns
    ).filter("stored > 0")
    return [with_columns(matched, inserted="1", merged="sent - 1")]


def _reconcile_watch_events(events: DataFrame, stored: Snapshot) -> list[DataFrame]:
    """Count a cancellation that closed nothing as unmatched, unless a watch it should have closed is still open."""
    watches = stored.read("fact_watches")
    cancels = aggregate(
        events.filter("w_action = 'CNCL'"),
        [*DELIVERY_ORDER, "w_c_id", "w_s_symb", "w_dts"],
        sent="count(*)",
    )
    applied_cancels = project(
        watches, batch_no="removed_batch_no", seq_no="removed_seq_no"
    ).distinct()
    open_watches = aggregate(
        watches.filter("removed_at IS NULL").withColumnRenamed("batch_no", "open_from"),
        ["customer_id", "symbol", "open_from"],
        since="min(struct(placed_at AS w_dts, seq_no))",
    )
    should_close = "w_c_id = customer_id AND w_s_symb = symbol AND open_from <= batch_no AND since < struct(w_dts, seq_no)"
    unmatched_cancels = cancels.join(
        applied_cancels, list(DELIVERY_ORDER), "left_anti"
    ).join(open_watches, F.expr(should_close), "left_anti")
    return [
        _reconcile_one_to_one(
            events.filter("w_action = 'ACTV'"), watches, *DELIVERY_ORDER
        ),
        with_columns(
            cancels.join(applied_cancels, list(DELIVERY_ORDER), "left_semi"),
            merged="sent",
        ),
        with_columns(unmatched_cancels, unmatched="sent"),
        _get_skipped_rows(events, "w_action IN ('ACTV', 'CNCL')"),
    ]
