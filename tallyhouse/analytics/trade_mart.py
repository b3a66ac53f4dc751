"""An incrementally maintained trade summary by month, status, current broker and customer tier.

A distinct count cannot be updated from the summary alone, so the mart also stores *cells*: each account's
measures per month and status, along with the group they belong to. A cell belongs to exactly one group and
contributes one account to it, which makes all four measures additive (Gupta, Mumick and Subrahmanian, 1993).
A refresh subtracts the changed cells from their old groups and adds them to their new ones, so an account
whose broker or tier changes is regrouped without reading any of its trades.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import diff_by_key
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
    union_all,
)
from tallyhouse.operators.versions import join_current_version
from tallyhouse.session import CODEGEN_SETTINGS, run_concurrently, with_default_settings
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.differences import differing_rows
from tallyhouse.storage.keyed_reads import read_among
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Draft, Snapshot, TableStore

SUMMARY, CELLS = "trade_summary", "account_cells"
GROUP = ["month_id", "status", "broker_id", "tier"]

_CELL_KEY = ["account_id", "month_id", "status"]
_SOURCE_TABLES = ("dim_trade", "dim_account", "dim_customer")
_MEASURES = {
    "trade_count": "bigint",
    "turnover": "decimal(28,2)",
    "commission": "decimal(28,2)",
}
_GROUP_MEASURES = {"trade_count": "bigint", "account_count": "bigint"} | _MEASURES
_WAREHOUSE_STATE_KEY = "warehouse_state"


def refresh_trade_mart(mart: TableStore, warehouse: Snapshot) -> bool:
    """Refresh the mart to a warehouse snapshot in one commit. Return False if it is already at or past that snapshot.

    A refresh can span any number of batches and revisions, and writes only the groups whose measures changed.
    All trades are scanned only if the mart is empty or the last processed snapshot is no longer retained.
    """
    mart_snapshot = mart.snapshot()
    last_processed = Snapshot(
        warehouse.store, mart_snapshot.notes().get(_WAREHOUSE_STATE_KEY)
    )
    if (warehouse.batch, warehouse.version) <= (
        last_processed.batch,
        last_processed.version,
    ):
        return False
    draft = mart_snapshot.next_draft()
    with scratch_scope(), with_default_settings(mart.spark, CODEGEN_SETTINGS):
        if last_processed.batch and last_processed.is_readable(*_SOURCE_TABLES):
            old_cells, cells = _recompute_affected_cells(
                mart_snapshot, last_processed, warehouse
            )
        else:
            old_cells, cells = (
                mart_snapshot.read(CELLS) if CELLS in mart_snapshot else None
            ), _compute_all_cells(warehouse)
        new_cells = _upsert_rows(draft, CELLS, cells, _CELL_KEY)
        deltas = with_columns(new_cells, account_count="int(trade_count > 0)")
        if old_cells is not None:
            deltas = union_all(
                [deltas, with_columns(_negate_measures(old_cells), account_count="-1")]
            )
        _upsert_rows(
            draft,
            SUMMARY,
            _apply_group_deltas(mart_snapshot, deltas, warehouse.batch),
            GROUP,
        )
    draft.note(_WAREHOUSE_STATE_KEY, warehouse.record)
    draft.commit()
    return True


def trade_summary(mart: Snapshot) -> DataFrame:
    """Return each group's trade count, distinct accounts, turnover, commission and the last batch that changed them."""
    return mart.read(SUMMARY).select(*GROUP, *_GROUP_MEASURES, "changed_batch_no")


def _compute_all_cells(warehouse: Snapshot) -> DataFrame:
    totals = _sum_measures(
        _compute_trade_measures(warehouse.read("dim_trade"), warehouse),
        _CELL_KEY,
        _MEASURES,
    )
    return _with_group_columns(
        totals, warehouse.read("dim_account"), warehouse.read("dim_customer")
    )


def _recompute_affected_cells(
    stored: Snapshot, seen: Snapshot, warehouse: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the stored cells whose trades or group may have changed, and their updated values plus any new cells."""
    spark = warehouse.store.spark

    def compute_trade_deltas() -> DataFrame:
        old, new = (
            _compute_trade_measures(df, warehouse)
            for df in differing_rows(seen, warehouse, "dim_trade")
        )
        return materialize(
            _sum_nonzero_deltas(
                union_all([_negate_measures(old), new]), _CELL_KEY, _MEASURES
            )
        )

    trade_deltas, regrouped_accounts = run_concurrently(
        spark,
        [compute_trade_deltas, partial(_find_regrouped_accounts, seen, warehouse)],
    )
    affected = union_all(
        [trade_deltas, with_columns(regrouped_accounts, is_moved="true")]
    )

    def read_affected_cells() -> DataFrame:
        is_affected = "account_id = _cell.account_id AND (is_moved OR struct(account_id, month_id, status) = _cell)"
        cells = read_among(stored, CELLS, affected.select("account_id"))
        cell_key = struct_expr(_CELL_KEY)
        return materialize(
            cells.join(
                project(affected, "is_moved", _cell=cell_key),
                F.expr(is_affected),
                "left_semi",
            )
        )

    old_cells, dimensions = run_concurrently(
        spark,
        [
            read_affected_cells,
            partial(_get_accounts_and_owners, affected.select("account_id"), warehouse),
        ],
    )
    return old_cells, _with_group_columns(
        _sum_measures(union_all([old_cells, trade_deltas]), _CELL_KEY, _MEASURES),
        *dimensions,
    )


def _find_regrouped_accounts(seen: Snapshot, warehouse: Snapshot) -> DataFrame:
    """Return each ``account_id`` whose broker, customer or customer tier has changed."""

    def find_changed_keys(name: str, key_column: str, *attributes: str) -> DataFrame:
        old_and_new = (
            df.filter("is_current").select(key_column, *attributes)
            for df in differing_rows(seen, warehouse, name)
        )
        return diff_by_key(*old_and_new, [key_column]).select(key_column)

    def find_accounts_with_tier_change() -> DataFrame:
        customers = materialize(
            find_changed_keys("dim_customer", "customer_id", "tier")
        )
        accounts = warehouse.read_with_replaced("dim_account").filter("is_current")
        return accounts.join(customers, "customer_id", "left_semi")

    tasks = [
        partial(
            find_changed_keys, "dim_account", "account_id", "customer_id", "broker_id"
        ),
        find_accounts_with_tier_change,
    ]
    return materialize(
        union_all(run_concurrently(warehouse.store.spark, tasks))
        .select("account_id")
        .distinct()
    )


def _apply_group_deltas(stored: Snapshot, moves: DataFrame, batch_no: int) -> DataFrame:
    groups = _sum_nonzero_deltas(moves, GROUP, _GROUP_MEASURES)
    if SUMMARY in stored:
        deltas = materialize(with_columns(groups, row_key=_build_key_expr(GROUP)))
        existing = read_among(stored, SUMMARY, deltas.select("month_id", "row_key"))
        groups = _sum_measures(
            union_all([deltas, existing.join(deltas, "row_key", "left_semi")]),
            GROUP,
            _GROUP_MEASURES,
        )
    return with_columns(groups, changed_batch_no=str(batch_no))


def _compute_trade_measures(trades: DataFrame, warehouse: Snapshot) -> DataFrame:
    months = project(
        warehouse.read("dim_date"),
        create_date_key="sk_date_id",
        month_id="calendar_month_id",
    )
    with_month = trades.join(months.hint("broadcast"), "create_date_key", "left")
    return project(
        with_month,
        *_CELL_KEY,
        "commission",
        trade_count="1",
        turnover="trade_price * quantity",
    )


def _get_accounts_and_owners(
    account_ids: DataFrame, warehouse: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the current versions of the given accounts, and their customers."""
    current = read_among(warehouse, "dim_account", account_ids).filter("is_current")
    accounts = materialize(
        current.select("account_id", "customer_id", "broker_id", "is_current")
    )
    return accounts, read_among(
        warehouse, "dim_customer", accounts.select("customer_id")
    )


def _with_group_columns(
    cells: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    with_account = join_current_version(
        cells, accounts, "account_id", "customer_id", "broker_id"
    )
    return join_current_version(with_account, customers, "customer_id", "tier").select(
        "account_id", *GROUP, *_MEASURES
    )


def _upsert_rows(
    draft: Draft, name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert rows by ``key_columns``, deleting those whose trade count is zero."""
    keyed = with_columns(df, row_key=_build_key_expr(key_columns))
    return draft.upsert(
        name, keyed, ["row_key"], "trade_count = 0", StorageLayout(key_columns)
    )


def _build_key_expr(columns: Sequence[str]) -> str:
    """Combine nullable columns into a single non-null key, since table keys cannot be null."""
    return f"to_json({struct_expr(columns)})"


def _negate_measures(df: DataFrame) -> DataFrame:
    return with_columns(df, **{measure: f"-{measure}" for measure in _MEASURES})


def _sum_measures(
    df: DataFrame, by: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    return aggregate(
        df,
        by,
        **{
            name: f"CAST(coalesce(sum({name}), 0) AS {data_type})"
            for name, data_type in measures.items()
        },
    )


def _sum_nonzero_deltas(
    df: DataFrame, by: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    return _sum_measures(df, by, measures).filter(
        " OR ".join(f"{measure} <> 0" for measure in measures)
    )
