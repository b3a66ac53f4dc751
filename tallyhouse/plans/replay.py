"""Compute the final state of selected warehouse tables directly from the staged feeds.

Reports that need only these tables can run without a load. If a loaded warehouse is available,
pass its tables to the report instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.joins import decode
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_latest_per_key,
    project,
    struct_expr,
    union_all,
)
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.operators.versions import build_history, join_version_as_of
from tallyhouse.sources.feeds import DELIVERY_ORDER, HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.accounts import (
    IS_ACCOUNT_ACTION,
    extract_account_patches,
    parse_account_updates,
    account_versions,
    join_brokers,
)
from tallyhouse.warehouse.brokers import select_brokers
from tallyhouse.warehouse.companies import parse_security_changes
from tallyhouse.warehouse.customers import (
    IS_CUSTOMER_ACTION,
    parse_customer_updates,
    build_customer_versions,
)
from tallyhouse.warehouse.static import build_static_table, with_date_keys
from tallyhouse.warehouse.trades import (
    build_initial_trade_states,
    build_incremental_trade_states,
)


def static_table(feeds: StagedFeeds, name: str) -> DataFrame:
    """Build the date dimension, the time dimension or a code lookup table by name."""
    return build_static_table(feeds["static_lines"], name)


def build_customer_history(
    feeds: StagedFeeds, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return all customer versions with their status and the requested attributes."""
    updates = parse_customer_updates(
        feeds.dated("customer_changes"), attributes=attributes
    )
    return _build_history_with_updates(
        build_customer_versions(feeds["customer_actions"], attributes),
        updates,
        "customer_id",
    )


def build_account_history(feeds: StagedFeeds) -> DataFrame:
    """Return all account versions with their status and owner."""
    updates = parse_account_updates(feeds.dated("account_changes")).drop(
        "broker_id", "account_desc", "tax_status"
    )
    return _build_history_with_updates(
        account_versions(feeds["customer_actions"], described=False),
        updates,
        "account_id",
    )


def get_current_accounts(feeds: StagedFeeds) -> DataFrame:
    """Return each account's current status and owner without building its full version history."""
    actions = feeds["customer_actions"]
    patched_accounts = aggregate(
        extract_account_patches(actions, described=False),
        ["account_id"],
        customer_id="min_by(customer_id, action_no)",
        status="max_by(status, action_no) FILTER (WHERE status IS NOT NULL)",
        since="coalesce(max(action_no) FILTER (WHERE status IS NOT NULL), min(action_no))",
    )
    deactivations = project(
        actions.filter("action_type = 'INACT'"), "action_no", customer_id="c_id"
    )
    latest_deactivations = materialize_if_large(
        aggregate(deactivations, ["customer_id"], departed="max(action_no)")
    )
    initial_states = project(
        patched_accounts.join(latest_deactivations, "customer_id", "left"),
        "account_id",
        "customer_id",
        status="if(departed > since, 'INACTIVE', status)",
        batch_no=str(HISTORICAL_BATCH),
        seq_no="0L",
    )
    states = initial_states.unionByName(
        project(
            parse_account_updates(feeds.dated("account_changes")),
            *initial_states.columns,
        )
    )
    return with_columns(
        get_latest_per_key(states, ["account_id"], DELIVERY_ORDER), is_current="true"
    )


def get_dimension_members(feeds: StagedFeeds) -> dict[str, DataFrame]:
    """Return the account, customer, security and trade dimension keys as single-column DataFrames."""
    actions = feeds["customer_actions"]
    records = project(feeds["trades"], "t_id", "batch_no")
    history = project(feeds["trade_history"], "line_no", t_id="th_t_id")
    trades = aggregate(
        union_all([records, history]),
        ["t_id"],
        last_batch="max(batch_no)",
        lines="count(line_no)",
    )
    is_loaded = f"last_batch > {HISTORICAL_BATCH} OR last_batch = {HISTORICAL_BATCH} AND lines > 0"
    return {
        "account_id": project(
            union_all([actions.filter(IS_ACCOUNT_ACTION), feeds["account_changes"]]),
            "ca_id",
        ),
        "customer_id": project(
            union_all([actions.filter(IS_CUSTOMER_ACTION), feeds["customer_changes"]]),
            "c_id",
        ),
        "symbol": project(parse_security_changes(feeds["finwire_lines"]), "symbol"),
        "trade_id": project(trades.filter(is_loaded), "t_id"),
    }


def build_trades_with_accounts(feeds: StagedFeeds) -> DataFrame:
    """Return each trade's final state, with the ``customer_id`` and ``broker_id`` assigned on insert."""
    initial_versions = materialize(
        account_versions(feeds["customer_actions"], described=False)
    )
    updates = parse_account_updates(feeds.dated("account_changes"))
    trades = _build_final_trades(
        feeds, initial_versions, updates, "account_id", ["customer_id", "broker_id"]
    )
    return join_brokers(trades, select_brokers(feeds["hr_employees"]))


def build_trades_with_companies(feeds: StagedFeeds, securities: DataFrame) -> DataFrame:
    """Return each trade's final state, with the ``sk_company_id`` assigned on insert."""
    return _build_final_trades(feeds, securities, None, "symbol", ["sk_company_id"])


def _build_final_trades(
    feeds: StagedFeeds,
    history: DataFrame,
    updates: DataFrame | None,
    key: str,
    foreign_keys: Sequence[str],
) -> DataFrame:
    """Resolve each trade's foreign keys as of the batch that inserts it, then apply later updates."""
    records = feeds["trades"]
    initial_states = build_initial_trade_states(
        records.filter(f"batch_no = {HISTORICAL_BATCH}"), feeds["trade_history"]
    )
    incremental_states = build_incremental_trade_states(
        records.filter(f"batch_no > {HISTORICAL_BATCH}")
    )

    versions = project(
        history.filter("is_current"),
        key,
        *foreign_keys,
        batch_no=str(HISTORICAL_BATCH),
        seq_no="0L",
    )
    if updates is not None:
        versions = versions.unionByName(project(updates, *versions.columns))
    version_ranges = project(
        get_latest_per_key(versions, [key, "batch_no"], ["seq_no"]),
        *foreign_keys,
        _member=key,
        _from="batch_no",
        _until=f"lead(batch_no) OVER (PARTITION BY {key} ORDER BY batch_no)",
    )
    as_of_condition = F.expr(
        f"{key} = _member AND _from <= first_batch_no AND coalesce(first_batch_no < _until, true)"
    )
    states = [
        join_version_as_of(initial_states, history, key, "first_day", *foreign_keys),
        incremental_states.join(
            materialize_if_large(version_ranges), as_of_condition, "left"
        ),
    ]
    merged = aggregate(
        union_all(states),
        ["trade_id"],
        _fixed=f"min_by({struct_expr(['account_id', *foreign_keys])}, batch_no)",
        _state="max_by(struct(status_code, quantity, trade_price, fee, commission), batch_no)",
        closed_at="max_by(closed_at, batch_no) FILTER (WHERE closed_at IS NOT NULL)",
    )
    trades = project(merged, "trade_id", "closed_at", "_fixed.*", "_state.*")
    trades = decode(
        trades, "status_code", static_table(feeds, "status_type"), status="name"
    )
    return with_date_keys(
        trades, static_table(feeds, "dim_date"), close_date_key=date_of("closed_at")
    )


def _build_history_with_updates(
    initial_versions: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    historical = with_columns(
        initial_versions, batch_no=str(HISTORICAL_BATCH), seq_no="action_no"
    ).selectExpr(*updates.columns)
    return build_history(historical.unionByName(updates), key, DELIVERY_ORDER)
