"""Trade reports: status transitions, price deviations, value quantiles, broker rankings and industry turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.market import get_valid_closes
from tallyhouse.functions.dates import date_of, epoch_seconds
from tallyhouse.operators.joins import asof_join, decode
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.scan import previous, with_running_aggregates, with_rank
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.sources.feeds import DELIVERY_ORDER, HISTORICAL_BATCH
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.trades import get_completed_trades

# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5_000


def summarize_status_transitions(history: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the frequency and duration of each transition between consecutive trade statuses."""
    historical = project(
        history,
        batch_no=str(HISTORICAL_BATCH),
        seq_no="line_no",
        trade_id="th_t_id",
        to_status="th_st_id",
        moment="th_dts",
    )
    incremental = project(
        records.filter(f"batch_no > {HISTORICAL_BATCH}"),
        *DELIVERY_ORDER,
        trade_id="t_id",
        to_status="t_st_id",
        moment="t_dts",
    )
    events = with_columns(
        historical.unionByName(incremental), moment=epoch_seconds("moment")
    )
    transitions = with_running_aggregates(
        events,
        ["trade_id"],
        DELIVERY_ORDER,
        from_status=previous("to_status"),
        since=previous("moment"),
    )
    return aggregate(
        with_columns(
            transitions,
            from_status="coalesce(from_status, 'START')",
            seconds="moment - since",
        ),
        ["from_status", "to_status"],
        step_count="count(*)",
        trade_count="count(DISTINCT trade_id)",
        backward_steps="count_if(seconds < 0)",
        mean_seconds="avg(seconds)",
        max_seconds="max(seconds)",
    )


def compare_prices_to_quotes(records: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each completed trade's price to the latest close as of its date; over 10% deviation is ``off_market``."""
    trades = project(
        get_completed_trades(records, "t_s_symb"),
        trade_id="t_id",
        symbol="t_s_symb",
        trade_price="t_trade_price",
        day=date_of("t_dts"),
    )
    closes = with_columns(get_valid_closes(quotes), day="quote_date")
    return with_columns(
        asof_join(
            materialize_if_large(trades),
            materialize_if_large(closes),
            ["symbol"],
            ["day"],
        ).drop("day"),
        deviation="CAST(trade_price - close_price AS double) / CAST(close_price AS double)",
        off_market="abs(trade_price - close_price) * 10 > close_price",
    )


def estimate_value_quantiles(records: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of completed trade values per month and trade type."""
    trades = project(
        get_completed_trades(records, "t_tt_id", "t_qty"),
        month_start=f"trunc({date_of('t_dts')}, 'month')",
        type_code="t_tt_id",
        cents="CAST(t_trade_price * 100 AS bigint) * t_qty",
    )
    groups = aggregate(
        trades,
        ["month_start", "type_code"],
        trade_count="count(*)",
        quantiles=f"percentile_approx(cents, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        highest="max(cents)",
    )
    cents_exprs = {
        "p50": "quantiles[0]",
        "p90": "quantiles[1]",
        "p99": "quantiles[2]",
        "max_value": "highest",
    }
    amount_exprs = {
        name: f"CAST(least({cents}, highest) * 0.01 AS decimal(20,2))"
        for name, cents in cents_exprs.items()
    }
    return project(groups, "month_start", "type_code", "trade_count", **amount_exprs)


def filter_completed_trades(
    trades: DataFrame, statuses: DataFrame, dates: DataFrame
) -> DataFrame:
    """Filter the trade dimension to completed trades and add the ``quarter_id`` and ``fiscal_year`` they closed in."""
    completed_status = project(statuses.filter("code = 'CMPT'"), "name").scalar()
    close_dates = project(
        dates,
        close_date_key="sk_date_id",
        quarter_id="calendar_qtr_id",
        fiscal_year="fiscal_year_id",
    )
    return trades.filter(F.expr("status") == completed_status).join(
        close_dates.hint("broadcast"), "close_date_key"
    )


def rank_brokers(completed_trades: DataFrame, brokers: DataFrame) -> DataFrame:
    """Rank brokers by quarterly commission, both firm-wide and within their branch."""
    commissions = aggregate(
        completed_trades.filter("broker_id IS NOT NULL"),
        ["quarter_id", "broker_id"],
        trade_count="count(*)",
        customer_count="count(DISTINCT customer_id)",
        commission="CAST(coalesce(sum(commission), 0) AS decimal(20,2))",
    )
    with_branch = commissions.join(project(brokers, "broker_id", "branch"), "broker_id")
    totals = materialize(
        project(
            with_branch,
            "quarter_id",
            "broker_id",
            "branch",
            "trade_count",
            "customer_count",
            "commission",
        )
    )
    firm_ranked = with_rank(totals, "firm_rank", ["quarter_id"], "commission")
    return with_rank(
        materialize_if_large(firm_ranked),
        "branch_rank",
        ["quarter_id", "branch"],
        "commission",
    )


def roll_up_turnover_by_industry(
    completed_trades: DataFrame, companies: DataFrame, industries: DataFrame
) -> DataFrame:
    """Roll up turnover and charges by fiscal year, sector and industry, with subtotals and a grand total.

    Each trade is attributed to its company's industry at the time of the trade.
    """
    company_industries = decode(
        companies,
        "industry_code",
        industries,
        sector_id="sector_id",
        listed_code="code",
    )
    classified = with_columns(
        completed_trades.filter("trade_price IS NOT NULL").join(
            project(company_industries, "sk_company_id", "sector_id", "listed_code"),
            "sk_company_id",
            "left",
        ),
        sector_id="nvl2(listed_code, sector_id, 'unknown')",
        industry_code="coalesce(listed_code, 'unknown')",
    )
    levels = ["fiscal_year", "sector_id", "industry_code"]
    per_account = aggregate(
        classified,
        [*levels, "account_id"],
        trades="count(*)",
        turnover="sum(trade_price * quantity)",
        charges="sum(coalesce(fee, 0) + coalesce(commission, 0))",
    )
    measures = {
        "trade_count": "sum(trades)",
        "account_count": "count(DISTINCT account_id)",
        "turnover": "CAST(sum(turnover) AS decimal(28,2))",
        "charges": "CAST(sum(charges) AS decimal(28,2))",
    }
    # Add a zero-count placeholder row so the rollup emits a grand total even when there are no trades.
    padded = union_all(
        [per_account, completed_trades.sparkSession.sql("SELECT 0L AS trades")]
    )
    totals = padded.rollup(*levels).agg(
        F.expr("bit_count(grouping_id()) AS level"),
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()),
    )
    return project(
        totals.filter(f"trade_count > 0 OR level = {len(levels)}"),
        "level",
        *levels,
        *measures,
    )
