"""Trial loads of individual tables from a folder of staged feeds.

Each function runs the production load for one table, its messages and their dependencies, writes to a
new warehouse in scratch space, and returns the table read back from that warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import project, union_all
from tallyhouse.plans.batch_load import MARKERS, MESSAGE_LOG
from tallyhouse.plans.historical import HistoricalLoad
from tallyhouse.plans.trial import run_trial_load
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.database import DatabaseTable, get_default_database_url
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.store import TableStore
from tallyhouse.warehouse.static import build_audit
from tallyhouse.warehouse.tables import CODE_TABLES, TABLES, drop_internal_columns

_TRADE_OVERVIEW_COLUMNS = """trade_id account_id symbol status cash_flag create_date_key close_date_key quantity trade_price
    commission executed_by batch_no""".split()


def _load_first_batch(
    spark: SparkSession, data_dir: str, table: str, *more_steps: str
) -> DataFrame:
    return drop_internal_columns(
        run_trial_load(spark, data_dir, table, *more_steps).read(table), table
    )


def _load_all_batches(
    spark: SparkSession, data_dir: str, table: str, *more_steps: str
) -> DataFrame:
    return drop_internal_columns(
        run_trial_load(spark, data_dir, table, *more_steps, all_batches=True).read(
            table
        ),
        table,
    )


def _load_incremental_rows(
    spark: SparkSession, data_dir: str, table: str, *more_steps: str
) -> DataFrame:
    return _load_all_batches(spark, data_dir, table, *more_steps).filter(
        f"batch_no > {HISTORICAL_BATCH}"
    )


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension, with one row per day."""
    return _load_first_batch(spark, data_dir, "dim_date", "unusable_static_lines")


def dim_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension, with one row per second of the day."""
    return _load_first_batch(spark, data_dir, "dim_time", "unusable_static_lines")


def code_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the industry, status, tax rate and trade type code tables and return their union."""
    snapshot = run_trial_load(spark, data_dir, *CODE_TABLES, "unusable_static_lines")
    return union_all(
        project(snapshot.read(name), f"'{name}' AS code_table", "*")
        for name in CODE_TABLES
    )


def audit_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the control totals declared by the source systems in the audit files of all batches."""
    draft = (
        TableStore(spark, create_scratch_folder(spark, "warehouse"))
        .snapshot()
        .next_draft()
    )
    control_totals_df = draft.append(
        "audit", build_audit(StagedFeeds(spark, data_dir)["static_lines"])
    )
    draft.commit()
    return control_totals_df


def dim_broker_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker dimension from the employees who are brokers."""
    return _load_first_batch(spark, data_dir, "dim_broker")


def dim_company_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of every company in the FINWIRE news feed."""
    return _load_first_batch(
        spark, data_dir, "dim_company", "company_alerts", "unusable_news"
    )


def dim_security_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of every security, joined to its company by ID or name."""
    return _load_first_batch(spark, data_dir, "dim_security", "unusable_news")


def financial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarterly filings, each joined to the company version effective when it was posted."""
    return _load_first_batch(spark, data_dir, "financial", "unusable_news")


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer history from the action log, enriched with phone numbers, tax rates and marketing data."""
    return _load_first_batch(spark, data_dir, "dim_customer", "customer_alerts")


def dim_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account history from the action log. Deactivating a customer closes their accounts."""
    return _load_first_batch(spark, data_dir, "dim_account")


def dim_trade_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch's trades, with lifecycle timestamps and the dimension versions as of the trade date."""
    return _load_first_batch(spark, data_dir, "dim_trade", "trade_alerts")


def prospect_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first marketing list, tagging prospects and matching them against customers."""
    return _load_first_batch(spark, data_dir, "prospect", "prospect_counts")


def fact_cash_balances_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch's end-of-day balances per account version."""
    return _load_first_batch(spark, data_dir, "fact_cash_balances")


def fact_holdings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch's holding changes, with the keys and price of the opening trade."""
    return _load_first_batch(spark, data_dir, "fact_holdings")


def fact_market_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch's quotes, with 52-week highs and lows, price-earnings ratio and yield."""
    return _load_first_batch(spark, data_dir, "fact_market_history", "earnings_alerts")


def fact_watches_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch's watches, with the dates they were placed and removed."""
    return _load_first_batch(spark, data_dir, "fact_watches")


def inc_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history after merging each batch's change feed."""
    return _load_all_batches(spark, data_dir, "dim_customer", "customer_alerts")


def inc_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account history after merging each batch's change feed."""
    return _load_all_batches(spark, data_dir, "dim_account")


def inc_trade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades after applying each batch's open, update and close events."""
    return _load_all_batches(spark, data_dir, "dim_trade", "trade_alerts")


def inc_prospect_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prospect from any marketing list, as of the last list that changed their record."""
    return _load_all_batches(spark, data_dir, "prospect", "prospect_counts")


def inc_cash_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances added by incremental batches, carried forward from the existing balances."""
    return _load_incremental_rows(spark, data_dir, "fact_cash_balances")


def inc_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding changes from incremental batches, enriched with the trades loaded as of each batch."""
    return _load_incremental_rows(spark, data_dir, "fact_holdings")


def inc_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes from incremental batches, with 52-week highs and lows that include previously loaded prices."""
    return _load_incremental_rows(
        spark, data_dir, "fact_market_history", "earnings_alerts"
    )


def inc_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all watches after each batch has inserted new ones and closed existing ones."""
    return _load_all_batches(spark, data_dir, "fact_watches")


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end markers, row counts and alerts logged for all batches."""
    return run_trial_load(
        spark, data_dir, *MARKERS, *HistoricalLoad.MESSAGE_STEPS, all_batches=True
    ).read(MESSAGE_LOG)
