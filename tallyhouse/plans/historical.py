"""Historical load: build every warehouse table from the brokerage's full history in the first batch."""

from __future__ import annotations

from functools import partialmethod

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import with_columns
from tallyhouse.plans.batch_load import MESSAGE_LOG, BatchLoad
from tallyhouse.quality import alerts
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.store import Snapshot
from tallyhouse.warehouse import (
    accounts,
    brokers,
    cash,
    companies,
    customers,
    holdings,
    market,
    messages,
    prospects,
    static,
    trades,
    watches,
)
from tallyhouse.warehouse.tables import TABLES

# Tables that are range-partitioned by ID, mapped to the feed and column used to estimate the density of those IDs.
_RANGE_PARTITION_SOURCES = {
    "dim_customer": ("customer_actions", "c_id"),
    "dim_account": ("customer_actions", "ca_id"),
    "dim_trade": ("trades", "t_id"),
    "fact_cash_balances": ("cash_transactions", "ct_ca_id"),
    "latest_balances": ("customer_actions", "ca_id"),
    "open_watches": ("watch_history", "w_c_id"),
}


class HistoricalLoad(BatchLoad):
    """Initial full load. Each fact references the dimension versions that were effective on its date."""

    TABLE_STEPS = tuple(name for name in TABLES if name != MESSAGE_LOG)
    MESSAGE_STEPS = (*BatchLoad.MESSAGE_STEPS, "company_alerts")
    QUARANTINE_STEPS = (
        *BatchLoad.QUARANTINE_STEPS,
        "unusable_static_lines",
        "unusable_news",
    )

    def arrangement(self, table_name: str) -> StorageLayout:
        default_layout = super().arrangement(table_name)
        if table_name not in _RANGE_PARTITION_SOURCES:
            return default_layout
        feed_name, id_column = _RANGE_PARTITION_SOURCES[table_name]
        return default_layout.by_id_range(self.feed(feed_name).select(id_column))

    def first_stored(self, table_name: str) -> Snapshot:
        return self.after(table_name)

    def _static_table(self, table_name: str) -> DataFrame:
        return static.build_static_table(self.feed("static_lines"), table_name)

    dim_date = partialmethod(_static_table, "dim_date")
    dim_time = partialmethod(_static_table, "dim_time")
    industry = partialmethod(_static_table, "industry")
    status_type = partialmethod(_static_table, "status_type")
    tax_rate = partialmethod(_static_table, "tax_rate")
    trade_type = partialmethod(_static_table, "trade_type")

    def audit(self) -> DataFrame:
        return static.build_audit(self.feed("static_lines"))

    def dim_broker(self) -> DataFrame:
        return brokers.build_brokers(
            self.feed("hr_employees"), *self.tables("dim_date")
        )

    def dim_company(self) -> DataFrame:
        return companies.build_companies(
            self.feed("finwire_lines"), *self.tables("status_type", "industry")
        )

    def dim_security(self) -> DataFrame:
        return companies.build_securities(
            self.feed("finwire_lines"), *self.tables("dim_company", "status_type")
        )

    def financial(self) -> DataFrame:
        return companies.build_financials(
            self.feed("finwire_lines"), *self.tables("dim_company")
        )

    def dim_customer(self) -> DataFrame:
        return self.customer_rows(
            customers.build_customer_versions(self.feed("customer_actions"))
        )

    def dim_account(self) -> DataFrame:
        versions_df = accounts.account_versions(self.feed("customer_actions"))
        return accounts.build_accounts(
            versions_df, *self.tables("dim_customer", "dim_broker")
        )

    def dim_trade(self) -> DataFrame:
        lookups = trades.TradeLookups(*self.tables(*trades.TradeLookups._fields))
        return trades.build_trades(
            self.feed("trades"), self.feed("trade_history"), lookups
        )

    def prospect(self) -> DataFrame:
        prospects_df = prospects.get_initial_prospects(self.feed("prospects"))
        return prospects.build_prospects(
            prospects_df, *self.tables("dim_customer", "dim_date"), self.batch.date
        )

    def fact_cash_balances(self) -> DataFrame:
        transactions_df = self.feed("cash_transactions")
        lookups = self.tables("dim_account", "dim_date")
        return cash.build_balances(
            transactions_df, *lookups, per_version=self.options.balance_per_version
        )

    def fact_holdings(self) -> DataFrame:
        changes_df = self.feed("holding_history")
        return holdings.build_holdings(
            changes_df,
            *self.tables("dim_trade"),
            priced_by=self.options.holdings_priced_by,
        )

    def fact_market_history(self) -> DataFrame:
        quotes_df = self.feed("daily_market")
        lookups = self.tables("dim_security", "financial", "dim_date")
        return market.build_market_history(
            quotes_df, *lookups, earnings_by=self.options.earnings_by
        )

    def fact_watches(self) -> DataFrame:
        return watches.build_watches(
            self.feed("watch_history"),
            *self.tables("dim_customer", "dim_security", "dim_date"),
        )

    def customer_alerts(self) -> DataFrame:
        alert_fields_df = with_columns(
            alerts.extract_action_alert_fields(self.feed("customer_actions")),
            batch_date=f"DATE'{self.batch.date}'",
        )
        return messages.build_alert_messages(
            "DimCustomer", alerts.generate_customer_alerts(alert_fields_df)
        )

    def company_alerts(self) -> DataFrame:
        return messages.build_alert_messages(
            "DimCompany", alerts.generate_rating_alerts(self.feed("finwire_lines"))
        )

    def prospect_counts(self) -> DataFrame:
        return messages.build_row_count_messages(
            "Prospect", {"Inserted rows": self.written("prospect")}
        )

    def unusable_static_lines(self) -> DataFrame:
        return static.get_invalid_lines(
            self.feed("static_lines"), static.STATIC_FORMATS
        )

    def unusable_news(self) -> DataFrame:
        return companies.get_invalid_records(self.feed("finwire_lines"))
