"""Entry points for the analytical reports, each run against a directory of staged feeds."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    cash,
    market,
    people,
    performance,
    portfolio,
    risk,
    trading,
    watching,
)
from tallyhouse.analytics.history import look_up_history
from tallyhouse.analytics.trade_mart import refresh_trade_mart, trade_summary
from tallyhouse.functions.dates import date_of
from tallyhouse.functions.people import MATCH_COLUMNS
from tallyhouse.operators.relational import project
from tallyhouse.plans import replay
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.trial import run_trial_load
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.scratch import materialize, create_scratch_folder
from tallyhouse.storage.store import TableStore
from tallyhouse.warehouse.accounts import account_versions, join_brokers
from tallyhouse.warehouse.brokers import select_brokers
from tallyhouse.warehouse.companies import (
    build_financials,
    build_company_lookup,
    build_company_versions,
    build_security_versions,
)
from tallyhouse.warehouse.customers import build_customer_versions


def continuous_cash_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day balances across account versions, assigning late-arriving transactions to their event date."""
    return cash.compute_daily_balances(
        StagedFeeds(spark, data_dir)["cash_transactions"]
    ).drop("credits", "debits")


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly cash statements with average daily balance and overdrawn days, including inactive months."""
    return cash.build_monthly_statements(
        StagedFeeds(spark, data_dir)["cash_transactions"]
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate active accounts per month, per year and overall from persisted monthly HyperLogLog sketches."""
    sketch_dir = sketch_dir or f"{create_scratch_folder(spark, 'sketches')}/monthly"
    sketches = cash.build_monthly_activity_sketches(
        StagedFeeds(spark, data_dir)["cash_transactions"]
    )
    sketches.write.parquet(sketch_dir)
    return cash.active_accounts(spark.read.schema(sketches.schema).parquet(sketch_dir))


def restated_52_week_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low per symbol and day, after applying all late-arriving and corrected quotes."""
    return market.compute_restated_ranges(StagedFeeds(spark, data_dir)["daily_market"])


def incremental_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored 52-week highs and lows that a full rebuild would change."""
    market_history = run_trial_load(
        spark, data_dir, "fact_market_history", all_batches=True
    ).read("fact_market_history")
    return market.find_range_drift(
        market_history, StagedFeeds(spark, data_dir)["daily_market"]
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that advanced, declined or set a new 52-week high or low each day."""
    return market.compute_daily_breadth(StagedFeeds(spark, data_dir)["daily_market"])


def trailing_eps_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's earnings per share over the previous four quarters, after restatements."""
    finwire_lines = StagedFeeds(spark, data_dir)["finwire_lines"]
    return market.compute_restated_trailing_eps(
        build_financials(finwire_lines, build_company_lookup(finwire_lines))
    )


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credit rating transitions for each calendar year through the year of the historical batch."""
    feeds = StagedFeeds(spark, data_dir)
    calendar = project(replay.static_table(feeds, "dim_date"), year="year(date_value)")
    years = (
        calendar.filter(f"year <= {feeds.dates[HISTORICAL_BATCH].year}")
        .distinct()
        .collect()
    )
    return market.count_rating_transitions(
        build_company_versions(feeds["finwire_lines"]), [row.year for row in years]
    )


def trade_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade status transitions and their durations."""
    feeds = StagedFeeds(spark, data_dir)
    return trading.summarize_status_transitions(feeds["trade_history"], feeds["trades"])


def trade_price_against_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each completed trade's price with the latest quote as of its trade date."""
    feeds = StagedFeeds(spark, data_dir)
    return trading.compare_prices_to_quotes(feeds["trades"], feeds["daily_market"])


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade value per month and trade type."""
    return trading.estimate_value_quantiles(StagedFeeds(spark, data_dir)["trades"])


def broker_commission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brokers by quarterly commission, attributing each trade to the account's broker at trade time."""
    feeds = StagedFeeds(spark, data_dir)
    completed_trades = _get_completed_trades(
        feeds, replay.build_trades_with_accounts(feeds)
    )
    return trading.rank_brokers(completed_trades, select_brokers(feeds["hr_employees"]))


def industry_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by fiscal year, sector and industry, with subtotals."""
    feeds = StagedFeeds(spark, data_dir)
    companies = materialize(build_company_lookup(feeds["finwire_lines"]))
    securities = materialize(build_security_versions(feeds["finwire_lines"], companies))
    completed_trades = _get_completed_trades(
        feeds, replay.build_trades_with_companies(feeds, securities)
    )
    return trading.roll_up_turnover_by_industry(
        completed_trades, companies, replay.static_table(feeds, "industry")
    )


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's open positions at the latest closing price."""
    feeds = StagedFeeds(spark, data_dir)
    return portfolio.value_positions(
        feeds["holding_history"], feeds["trades"], feeds["daily_market"]
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, tail_share: float = 0.01
) -> DataFrame:
    """Compute historical value at risk for each account's open positions, over the worst ``tail_share`` of days."""
    quotes = StagedFeeds(spark, data_dir)["daily_market"]
    return risk.value_at_risk(portfolio_valuation(spark, data_dir), quotes, tail_share)


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly gain and time-weighted growth from its positions on every trading day."""
    feeds = StagedFeeds(spark, data_dir)
    return performance.compute_monthly_performance(
        feeds["holding_history"], feeds["trades"], feeds["daily_market"]
    )


def stored_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account's balances and the symbol's trailing-year quotes as of each incremental trade record."""
    warehouse = run_trial_load(
        spark, data_dir, "fact_cash_balances", "fact_market_history", all_batches=True
    )
    trade_records = StagedFeeds(spark, data_dir)["trades"].filter(
        f"batch_no > {HISTORICAL_BATCH}"
    )
    members_expr = (
        "stack(2, 'account', string(t_ca_id), 'security', t_s_symb) AS (kind, member)"
    )
    return look_up_history(
        warehouse.store,
        project(trade_records, members_expr, as_of_date=date_of("t_dts")),
    )


def trade_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trade mart by month, status, current broker and customer tier, refreshing it after each batch."""
    mart = TableStore(spark, create_scratch_folder(spark, "mart"))
    load_options = LoadOptions(on_loaded=partial(refresh_trade_mart, mart))
    run_trial_load(
        spark,
        data_dir,
        "dim_trade",
        "dim_account",
        "dim_customer",
        all_batches=True,
        options=load_options,
    )
    return trade_summary(mart.snapshot())


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term realized gains per account and year."""
    feeds = StagedFeeds(spark, data_dir)
    return portfolio.compute_yearly_gains(feeds["holding_history"], feeds["trades"])


def customer_wealth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's accounts, cash, holdings and open watches after loading all batches."""
    warehouse = run_trial_load(
        spark, data_dir, "dim_account", "fact_watches", all_batches=True
    )
    return portfolio.summarize_wealth(
        warehouse.read("dim_customer"),
        warehouse.read("dim_account"),
        StagedFeeds(spark, data_dir)["cash_transactions"],
        portfolio_valuation(spark, data_dir),
        warehouse.read("fact_watches"),
    )


def watch_to_trade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-symbol conversion rate from a watch to a completed trade by the same customer."""
    feeds = StagedFeeds(spark, data_dir)
    return watching.compute_conversion_by_symbol(
        feeds["watch_history"], feeds["trades"], replay.get_current_accounts(feeds)
    )


def co_watched_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, return the five symbols most often watched by the same customers."""
    return watching.find_co_watched_symbols(
        StagedFeeds(spark, data_dir)["watch_history"]
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer attribute changes with their old value, new value and effective date."""
    return people.compute_attribute_changes(
        replay.build_customer_history(
            StagedFeeds(spark, data_dir), people.LOGGED_ATTRIBUTES
        )
    )


def accounts_as_of_date(
    spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2021, 6, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of all accounts and their owners' details as of ``day``."""
    feeds = StagedFeeds(spark, data_dir)
    actions = feeds["customer_actions"]
    accounts = join_brokers(
        account_versions(actions), select_brokers(feeds["hr_employees"])
    )
    return people.get_account_snapshot(
        accounts, build_customer_versions(actions, ["tier", "state_prov"]), day
    )


def prospect_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prospects in the historical batch that have no exact customer match but have one at edit distance 1."""
    historical_batch = StagedFeeds(spark, data_dir).batch(HISTORICAL_BATCH)
    return people.find_fuzzy_matches(
        historical_batch.feed("prospects"),
        build_customer_versions(
            historical_batch.feed("customer_actions"), MATCH_COLUMNS
        ),
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households, linked transitively by shared addresses, emails or phones."""
    actions = StagedFeeds(spark, data_dir)["customer_actions"]
    return people.group_households(
        build_customer_versions(actions, people.HOUSEHOLD_ATTRIBUTES)
    )


def management_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's management chain and count the staff and brokers below them."""
    return people.build_management_hierarchy(
        StagedFeeds(spark, data_dir)["hr_employees"]
    )


def _get_completed_trades(feeds: StagedFeeds, trades: DataFrame) -> DataFrame:
    statuses = replay.static_table(feeds, "status_type")
    dates = replay.static_table(feeds, "dim_date")
    return trading.filter_completed_trades(trades, statuses, dates)
