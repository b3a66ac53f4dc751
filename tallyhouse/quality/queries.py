"""Data quality reports over a directory of staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.people import MATCH_COLUMNS
from tallyhouse.operators.relational import project, union_all
from tallyhouse.plans import replay
from tallyhouse.plans.trial import run_trial_load
from tallyhouse.quality import (
    alerts,
    audit,
    constraints,
    integrity,
    profile,
    timeliness,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import FACT_FEEDS, HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse import companies
from tallyhouse.warehouse.static import build_audit

_IS_FIRST_BATCH = f"batch_no = {HISTORICAL_BATCH}"
_EARNINGS_COLUMNS = ("sk_company_id", "fi_year", "fi_quarter", "basic_eps")

# Feed columns that reference each dimension's natural key.
_FOREIGN_KEY_COLUMNS = {
    "account_id": ("trades.t_ca_id", "cash_transactions.ct_ca_id"),
    "customer_id": ("watch_history.w_c_id",),
    "symbol": ("trades.t_s_symb", "daily_market.dm_s_symb", "watch_history.w_s_symb"),
    "trade_id": ("holding_history.hh_h_t_id", "holding_history.hh_t_id"),
}


def customer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer records in any batch with an invalid tier or an out-of-range birth date."""
    feeds = StagedFeeds(spark, data_dir)
    customers = union_all(
        [
            alerts.extract_action_alert_fields(feeds["customer_actions"]),
            alerts.extract_change_alert_fields(feeds["customer_changes"]),
        ]
    )
    return alerts.generate_customer_alerts(
        customers.join(feeds.batch_dates().hint("broadcast"), "batch_no", "left")
    )


def company_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report company records with an invalid credit rating."""
    return alerts.generate_rating_alerts(StagedFeeds(spark, data_dir)["finwire_lines"])


def trade_charge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades whose commission or fee exceeds the trade value at the end of a batch."""
    feeds = StagedFeeds(spark, data_dir)
    return alerts.generate_trade_record_alerts(feeds["trades"], feeds["trade_history"])


def no_earnings_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quotes stored without a price-earnings ratio, along with the cause."""
    feeds = StagedFeeds(spark, data_dir)
    finwire_lines = feeds["finwire_lines"]
    company_lookup = materialize(companies.build_company_lookup(finwire_lines))
    securities, financials = run_concurrently(
        spark,
        [
            lambda: materialize(
                companies.build_security_versions(finwire_lines, company_lookup)
            ),
            lambda: materialize(
                project(
                    companies.build_financials(finwire_lines, company_lookup),
                    *_EARNINGS_COLUMNS,
                )
            ),
        ],
    )
    alerts_df = alerts.explain_missing_earnings(
        feeds["daily_market"], securities, financials
    )
    return project(
        alerts_df,
        "batch_no",
        "seq_no",
        "symbol",
        "quote_date",
        "message_text",
        "message_data",
        "cause",
    )


def constraint_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count violations per constraint in loaded customers, accounts, trades and prospects; ``strict`` raises on any."""
    table_constraints = constraints.CORE_CONSTRAINTS
    warehouse = run_trial_load(spark, data_dir, *table_constraints)
    report = constraints.check_constraints(
        {name: warehouse.read(name) for name in table_constraints}, table_constraints
    )
    if strict:
        constraints.enforce_constraints(report)
    return report


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the first batch and report missing, blank and over-length values, failed lookups and duplicate keys."""
    return run_trial_load(
        spark, data_dir, *constraints.CONSTRAINTS, "load_checks"
    ).read("load_checks")


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys within a batch. Incremental trades are exempt, as they have one row per event."""
    feeds = StagedFeeds(spark, data_dir)
    return union_all(
        integrity.find_duplicate_keys(
            name,
            feeds[name].filter(_IS_FIRST_BATCH) if name == "trades" else feeds[name],
        )
        for name in integrity.NATURAL_KEYS
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account, customer, symbol and trade keys that the feeds reference but no dimension version contains."""
    feeds = StagedFeeds(spark, data_dir)
    members_by_key = replay.get_dimension_members(feeds)
    return union_all(
        integrity.find_orphan_keys(members, _get_referencing_feeds(feeds, key))
        for key, members in members_by_key.items()
    )


def early_arriving_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts, customers and symbols referenced by facts dated before their first dimension version."""
    feeds = StagedFeeds(spark, data_dir)
    histories = {
        "account_id": replay.build_account_history(feeds),
        "customer_id": replay.build_customer_history(feeds),
        "symbol": companies.parse_security_changes(feeds["finwire_lines"]),
    }
    return union_all(
        timeliness.find_early_arriving_facts(
            df, key, _get_referencing_feeds(feeds, key)
        )
        for key, df in histories.items()
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feed and batch, how many records were due in an earlier batch and how late they are."""
    feeds = StagedFeeds(spark, data_dir)
    return union_all(
        timeliness.count_late_deliveries(name, feeds[name], feeds.dates)
        for name in timeliness.EVENT_TIME_COLUMNS
    )


def version_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, accounts, companies and securities with versions that were never effective."""
    feeds = StagedFeeds(spark, data_dir)
    finwire_lines = feeds["finwire_lines"]
    return union_all(
        [
            integrity.find_irregular_histories(
                "customer", replay.build_customer_history(feeds), "customer_id"
            ),
            integrity.find_irregular_histories(
                "account", replay.build_account_history(feeds), "account_id"
            ),
            integrity.find_irregular_histories(
                "company", companies.build_company_versions(finwire_lines), "company_id"
            ),
            integrity.find_irregular_histories(
                "security", companies.build_security_history(finwire_lines), "symbol"
            ),
        ]
    )


def holding_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holding changes that do not start from their lot's previous quantity, which suggests missing rows."""
    return integrity.find_broken_holding_chains(
        StagedFeeds(spark, data_dir)["holding_history"]
    )


def trade_settlement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each completed trade settled on time, late or not at all."""
    feeds = StagedFeeds(spark, data_dir)
    trade_types = replay.static_table(feeds, "trade_type")
    return integrity.match_settlements(
        feeds["trades"], feeds["cash_transactions"], trade_types
    )


def audit_customer_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch control totals for the customer and account feeds."""
    feeds = StagedFeeds(spark, data_dir)
    return audit.count_customer_feeds(
        feeds.batch_dates(),
        feeds["customer_actions"],
        feeds["customer_changes"],
        feeds["account_changes"],
    )


def audit_finwire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each type and the invalid lines in each quarterly FINWIRE file."""
    return audit.count_news_files(StagedFeeds(spark, data_dir)["finwire_lines"])


def audit_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch control totals for the HR, FINWIRE, prospect, daily market and watch feeds."""
    feeds = StagedFeeds(spark, data_dir)
    batches = feeds.batch_dates()
    other_counts = audit.count_other_feeds(
        batches,
        feeds["hr_employees"],
        feeds["finwire_lines"],
        feeds["daily_market"],
        feeds["watch_history"],
    )
    return other_counts.unionByName(
        audit.count_prospects(
            batches,
            feeds["prospects"],
            replay.build_customer_history(feeds, MATCH_COLUMNS),
        )
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the control totals declared by the source systems against the actual counts."""
    actual_counts = audit_customer_account_counts(spark, data_dir).unionByName(
        audit_feed_counts(spark, data_dir)
    )
    return audit.reconcile(
        build_audit(StagedFeeds(spark, data_dir)["static_lines"]), actual_counts
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row, null and distinct counts for every fact feed column to help detect bad deliveries."""
    feeds = StagedFeeds(spark, data_dir)
    return union_all(profile.profile_columns(name, feeds[name]) for name in FACT_FEEDS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and symbols that appear in at least 1% of a feed's rows."""
    feeds = StagedFeeds(spark, data_dir)
    key_columns = (
        ("cash_transactions", "ct_ca_id"),
        ("trades", "t_ca_id"),
        ("trades", "t_s_symb"),
        ("watch_history", "w_s_symb"),
    )
    return union_all(
        profile.find_frequent_values(name, feeds[name], column)
        for name, column in key_columns
    )


def _get_referencing_feeds(feeds: StagedFeeds, key: str) -> dict[str, DataFrame]:
    return {
        source: feeds[source.partition(".")[0]] for source in _FOREIGN_KEY_COLUMNS[key]
    }
