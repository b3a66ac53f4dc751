"""Incremental load: apply the change feeds of each batch after the first to the existing warehouse."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import wait
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.people import match_key
from tallyhouse.operators.keys import offset_surrogate_keys, with_surrogate_keys
from tallyhouse.operators.relational import with_columns, project, union_all
from tallyhouse.operators.sizing import is_small, materialize_if_large
from tallyhouse.operators.versions import close_versions, extend_history
from tallyhouse.plans.batch_load import (
    MESSAGE_LOG,
    NEXT_KEY_NAMES,
    QUARANTINE,
    BatchLoad,
)
from tallyhouse.plans.erasure import exclude_erased_versions, without_erased
from tallyhouse.quality import alerts
from tallyhouse.session import run_concurrently, start_in_background
from tallyhouse.storage.keyed_reads import build_pruning_filter, read_among
from tallyhouse.storage.store import Snapshot, Transform
from tallyhouse.warehouse import (
    accounts,
    cash,
    customers,
    holdings,
    market,
    messages,
    prospects,
    trades,
    watches,
)
from tallyhouse.warehouse.tables import MUTABLE_TABLES, TABLES


class IncrementalLoad(BatchLoad):
    """Incremental load. New facts reference the dimension versions that are current after this batch is merged.

    Each step reads only the warehouse rows that the batch references, and returns only inserted or
    updated rows. Shuffle and write volumes therefore scale with the batch rather than the warehouse, and
    read volume does not grow with fact history. Erased data is never written back.

    Each step prepares its lookups concurrently, while the tables they read are still being written.
    """

    TABLE_STEPS = tuple(name for name in MUTABLE_TABLES if name != MESSAGE_LOG)

    def stored(self, table_name: str, keys_df: DataFrame, *key_exprs: str) -> DataFrame:
        """Return the table's pre-batch rows that match ``keys_df``. The result may include other rows."""
        return self._look_up(self.before, table_name, keys_df, *key_exprs)

    def merged(self, table_name: str, keys_df: DataFrame, *key_exprs: str) -> DataFrame:
        """Like ``stored``, but read the table after this batch has been applied to it."""
        return self._look_up(self.after, table_name, keys_df, *key_exprs)

    def dim_customer(self) -> DataFrame:
        updates_df = customers.parse_customer_updates(
            self.feed("customer_changes"), self.batch.date
        )
        existing_df = self._open_versions(
            "dim_customer", project(updates_df, "customer_id")
        )
        versions_df = self._merge_versions(
            "dim_customer", "customer_id", existing_df, updates_df, self.customer_rows
        )
        return without_erased(self.draft, "dim_customer", versions_df)

    def dim_account(self) -> DataFrame:
        updates_df = accounts.parse_account_updates(
            self.feed("account_changes"), self.batch.date
        )
        existing_df, owners_df, brokers_df = self._at_once(
            partial(
                self._open_versions, "dim_account", project(updates_df, "account_id")
            ),
            partial(self.merged, "dim_customer", project(updates_df, "customer_id")),
            partial(self.merged, "dim_broker", project(updates_df, "broker_id")),
        )

        def join_owners(new_versions_df: DataFrame) -> DataFrame:
            return accounts.join_current_owners(new_versions_df, owners_df, brokers_df)

        return self._merge_versions(
            "dim_account", "account_id", existing_df, updates_df, join_owners
        )

    def dim_trade(self) -> DataFrame:
        events_df = self.feed("trades")
        existing_df, *dimension_dfs = self._at_once(
            partial(self.stored, "dim_trade", project(events_df, trade_id="t_id")),
            partial(self.merged, "dim_security", project(events_df, symbol="t_s_symb")),
            partial(
                self.merged, "dim_account", project(events_df, account_id="t_ca_id")
            ),
        )
        lookups = trades.TradeLookups(
            *dimension_dfs,
            *self.tables("status_type", "trade_type", "dim_date", "dim_time"),
        )
        return trades.upsert_trades(existing_df, events_df, lookups)

    def prospect(self) -> DataFrame:
        source_df = self.feed("prospects")
        changed_df = prospects.get_changed_prospects(
            self.stored("prospect", project(source_df, "agency_id")), source_df
        )
        retained_df = materialize_if_large(
            without_erased(self.draft, "prospect", changed_df)
        )
        candidate_customers_df = exclude_erased_versions(
            self.draft,
            self.merged("dim_customer", retained_df.select("match_key"), match_key()),
        )
        return prospects.build_prospects(
            retained_df,
            candidate_customers_df,
            *self.tables("dim_date"),
            self.batch.date,
        )

    def fact_cash_balances(self) -> DataFrame:
        transactions_df = self.feed("cash_transactions")
        per_version = self.options.balance_per_version
        accounts_df = self.merged(
            "dim_account", project(transactions_df, account_id="ct_ca_id")
        )
        current_accounts_df = materialize_if_large(accounts_df.filter("is_current"))
        keys_df = project(
            with_columns(current_accounts_df, account_version="version"),
            *cash.get_balance_key(per_version),
        )
        latest_balances_df = self.stored("latest_balances", keys_df)
        return cash.build_incremental_balances(
            latest_balances_df,
            transactions_df,
            current_accounts_df,
            *self.tables("dim_date"),
            per_version=per_version,
        )

    def fact_holdings(self) -> DataFrame:
        changes_df = self.feed("holding_history")
        priced_by = self.options.holdings_priced_by
        trades_df = self.merged(
            "dim_trade", holdings.get_referenced_trade_ids(changes_df, priced_by)
        )
        return holdings.build_holdings(changes_df, trades_df, priced_by=priced_by)

    def fact_market_history(self) -> DataFrame:
        quotes_df = self.feed("daily_market")
        company_key = self.options.earnings_by
        read_history = partial(
            self.stored,
            "fact_market_history",
            market.get_required_months(quotes_df),
            *market.SYMBOL_MONTH,
        )
        history_future = start_in_background(self.spark, read_history)
        try:
            securities_df = materialize_if_large(
                self.merged(
                    "dim_security", project(quotes_df, symbol="dm_s_symb")
                ).filter("is_current")
            )
            filings_df = self.merged(
                "financial",
                securities_df.select(*sorted({"company_id", company_key})).dropna(),
            )
            lookups = (securities_df, filings_df, *self.tables("dim_date"))
            return market.build_incremental_market_history(
                history_future, quotes_df, *lookups, earnings_by=company_key
            )
        finally:
            wait([history_future])

    def fact_watches(self) -> DataFrame:
        events_df = self.feed("watch_history")
        watch_keys_df = project(events_df, customer_id="w_c_id", symbol="w_s_symb")
        customers_df, securities_df, open_watches_df = self._at_once(
            partial(self.merged, "dim_customer", project(watch_keys_df, "customer_id")),
            partial(self.merged, "dim_security", project(watch_keys_df, "symbol")),
            partial(
                self.stored, "open_watches", watches.get_cancelled_watch_keys(events_df)
            ),
        )
        return watches.upsert_watches(
            open_watches_df,
            events_df,
            customers_df,
            securities_df,
            *self.tables("dim_date"),
        )

    def customer_alerts(self) -> DataFrame:
        alert_fields_df = with_columns(
            alerts.extract_change_alert_fields(self.feed("customer_changes")),
            batch_date=f"DATE'{self.batch.date}'",
        )
        messages_df = messages.build_alert_messages(
            "DimCustomer", alerts.generate_customer_alerts(alert_fields_df)
        )
        return without_erased(
            self.draft,
            MESSAGE_LOG,
            with_columns(messages_df, batch_no=str(self.batch.number)),
        )

    def unreadable_records(self) -> DataFrame:
        records_df = with_columns(
            super().unreadable_records(), batch_no=str(self.batch.number)
        )
        return without_erased(self.draft, QUARANTINE, records_df)

    def prospect_counts(self) -> DataFrame:
        written_df = self.written("prospect")
        dfs_by_label = {
            "Source rows": self.feed("prospects"),
            "Inserted rows": written_df.filter("change_class = 'new'"),
            "Updated rows": written_df.filter("change_class = 'changed'"),
        }
        return messages.build_row_count_messages("Prospect", dfs_by_label)

    def _at_once(self, *lookups: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.spark, lookups)

    def _look_up(
        self,
        get_snapshot: Callable[[str], Snapshot],
        table_name: str,
        keys_df: DataFrame,
        *key_exprs: str,
    ) -> DataFrame:
        """Read the rows that match ``keys_df``, and possibly others, from the snapshot given by ``get_snapshot``.

        A table keeps its initial storage layout, so the pruning filter can be built without waiting for that snapshot.
        """

        def build_filter() -> Transform | None:
            initial_snapshot = self.first_stored(table_name)
            if is_small(initial_snapshot.read_with_replaced(table_name)):
                return None
            return build_pruning_filter(
                initial_snapshot.tables()[table_name].arrangement, keys_df, *key_exprs
            )

        pruning_filter, snapshot = run_concurrently(
            self.spark, [build_filter, partial(get_snapshot, table_name)]
        )
        return (
            snapshot.read(table_name, pruning_filter)
            if pruning_filter
            else _read_for_keys(snapshot, table_name, keys_df, *key_exprs)
        )

    def _open_versions(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Return the existing versions of these keys that this batch can close or supersede, and possibly others."""
        return materialize_if_large(
            self.stored(table_name, keys_df).filter(
                f"is_current OR superseded_on > DATE'{self.batch.date}'"
            )
        )

    def _merge_versions(
        self,
        table_name: str,
        business_key: str,
        existing_df: DataFrame,
        updates_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the SCD Type 2 changes: new versions from ``updates_df`` and the existing versions they close."""
        (surrogate_key,) = TABLES[table_name].key
        batch_date_expr = f"DATE'{self.batch.date}'"
        new_versions_df = with_surrogate_keys(
            extend_history(existing_df, updates_df, business_key, ["seq_no"]),
            surrogate_key,
            [business_key, "version"],
        )
        if next_key := self.before(table_name).notes().get(NEXT_KEY_NAMES[table_name]):
            new_versions_df = with_columns(
                new_versions_df, **{surrogate_key: f"{surrogate_key} + {next_key}"}
            )
        else:
            new_versions_df = offset_surrogate_keys(
                new_versions_df,
                surrogate_key,
                self.before(table_name).read_with_replaced(table_name),
            )
        return union_all(
            [
                enrich(new_versions_df),
                close_versions(existing_df, updates_df, business_key, batch_date_expr),
            ]
        )


def _read_for_keys(
    snapshot: Snapshot, table_name: str, keys_df: DataFrame, *key_exprs: str
) -> DataFrame:
    """Read with ``read_among``, or read the full table if it is too small to benefit from pruning."""
    if is_small(snapshot.read_with_replaced(table_name)):
        return snapshot.read(table_name)
    return read_among(snapshot, table_name, keys_df, *key_exprs)
