"""Edge-case tests for the reports, using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from decimal import Decimal as D

import pyarrow.parquet
import pytest

from tallyhouse.analytics import trading
from tallyhouse.analytics.market import find_range_drift
from tallyhouse.analytics.risk import value_at_risk
from tallyhouse.catalog import QUERIES
from tallyhouse.quality.constraints import check_constraints, check_unique_keys
from tallyhouse.sources import newswire
from tallyhouse.sources.staged import STAGED_TABLES
from tallyhouse.warehouse.tables import TABLES
from tests.extract_files import news_line
from tests.helpers import (
    make_arrow_table,
    parse_date,
    make_df,
    moment,
    get_physical_plan,
    values,
)

STATIC_LINES = [
    *(
        {"batch_no": n, "file_name": "BatchDate.txt", "line": f"2022-0{n}-28"}
        for n in (1, 2, 3)
    ),
    *(
        {"file_name": "TradeType.txt", "line": line}
        for line in ("TLB|Buy|0|0", "TLS|Sell|1|0")
    ),
    *(
        {
            "file_name": "Date.txt",
            "line": f"{n}|2022-01-0{n}|d|1|y|1|q|1|m|1|w|1|d|1|f|1|f|0",
        }
        for n in range(1, 10)
    ),
]
NEWS_FIELDS = {
    "CMP": newswire.COMPANY_FIELDS,
    "SEC": newswire.SECURITY_FIELDS,
    "FIN": newswire.FINANCIAL_FIELDS,
}


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a query on the given rows. By default, rows are numbered from 1 and belong to batch 1."""

    def run_query(name: str, **tables: list[dict]):
        staging_dir = tmp_path_factory.mktemp("feeds")
        for table, columns in STAGED_TABLES.items():
            numbered_rows = enumerate(
                tables.get(table, STATIC_LINES if table == "static_lines" else []), 1
            )
            rows = [
                {"seq_no": n, "line_no": n, "action_no": n, "batch_no": 1, **row}
                for n, row in numbered_rows
            ]
            pyarrow.parquet.write_table(
                make_arrow_table(columns, rows), staging_dir / f"{table}.parquet"
            )
        return QUERIES[name](spark, str(staging_dir))

    return run_query


def make_payment(account, at, amount, **overrides):
    return {"ct_ca_id": account, "ct_dts": moment(at), "ct_amt": D(amount), **overrides}


def make_quote(symbol, date, close, high=None, low=None, **overrides):
    prices = {
        "dm_close": D(close),
        "dm_high": D(high or close),
        "dm_low": D(low or close),
    }
    return {"dm_s_symb": symbol, "dm_date": parse_date(date), **prices, **overrides}


def make_trade(trade_id, at, price=10, account=1, symbol="A", **overrides):
    base_fields = {
        "t_id": trade_id,
        "t_dts": moment(at),
        "t_ca_id": account,
        "t_s_symb": symbol,
    }
    return {
        **base_fields,
        "t_st_id": "CMPT",
        "t_tt_id": "TLB",
        "t_qty": 1,
        "t_trade_price": D(price),
        **overrides,
    }


def make_holding(lot_id, trade_id, before_qty, after_qty, **overrides):
    return {
        "hh_h_t_id": lot_id,
        "hh_t_id": trade_id,
        "hh_before_qty": before_qty,
        "hh_after_qty": after_qty,
        **overrides,
    }


def make_watch(customer, symbol, at, kind="ACTV", **overrides):
    return {
        "w_c_id": customer,
        "w_s_symb": symbol,
        "w_dts": moment(at),
        "w_action": kind,
        **overrides,
    }


def make_action(kind, customer, account=None, at="2021-01-01", sent=""):
    ids = {"c_id": customer, "ca_id": account}
    return {
        "action_type": kind,
        "action_ts": moment(at),
        **ids,
        "body": f"<Customer {sent}/>",
    }


def make_news_record(posting_date, kind, file_name="FINWIRE2020Q1", **field_values):
    return {
        "file_name": file_name,
        "line": news_line(
            posting_date, kind, NEWS_FIELDS.get(kind, ()), **field_values
        ),
    }


def test_monthly_statements_round_half_cents_away_from_zero(report):
    april_payments = [
        make_payment(1, "2022-04-16", "0.01"),
        make_payment(2, "2022-04-01", "-0.01"),
        make_payment(2, "2022-04-16", "0.01"),
    ]
    result_df = report(
        "account_monthly_statements",
        cash_transactions=[*april_payments, make_payment(1, "2022-05-31", "-3.11")],
    )
    amount_cols = (
        "opening_balance",
        "credits",
        "debits",
        "closing_balance",
        "average_balance",
    )
    assert values(
        result_df,
        *(f"int({name} * 100)" for name in amount_cols),
        "overdrawn_days",
        by="account_id, month_start",
    ) == [
        (0, 1, 0, 1, 1, 0),
        (1, 0, 311, -310, -9, 1),
        (0, 1, 1, 0, -1, 15),
        (0, 0, 0, 0, 0, 0),
    ]


def test_new_highs_use_365_day_window_and_exclude_ties(report):
    quotes = [
        make_quote("A", "2021-01-01", 9),
        make_quote("A", "2021-06-01", 5),
        make_quote("A", "2022-01-01", 8),
    ]
    quotes += [
        make_quote("B", "2021-01-02", 9),
        make_quote("B", "2021-06-01", 5),
        make_quote("B", "2022-01-01", 8),
    ]
    quotes += [make_quote("C", "2021-06-01", 5), make_quote("C", "2022-01-01", 5)]
    result_df = report("market_breadth", daily_market=quotes)
    count_cols = (
        "symbols",
        "advancing",
        "declining",
        "unchanged",
        "new_highs",
        "new_lows",
        "advance_decline_line",
    )
    assert values(result_df, *count_cols, by="quote_date")[1:] == [
        (1, 0, 0, 0, 0, 0, 0),
        (3, 0, 2, 0, 0, 2, -2),
        (3, 2, 0, 1, 1, 0, 0),
    ]


def test_rating_migration_compares_year_end_ratings(report):
    ratings = [
        ("20210101", 1, "AAA"),
        ("20211231", 1, "AA"),
        ("20221231", 1, "B"),
        ("20230101", 1, "C"),
    ]
    ratings += [
        ("20200101", 2, "AA"),
        ("20210601", 3, "AA"),
        ("20220101", 4, "A"),
        ("20210101", 5, "ZZ"),
    ]
    lines = [
        make_news_record(posting_date, "CMP", company_id=str(company), sp_rating=rating)
        for posting_date, company, rating in ratings
    ]
    result_df = report("rating_migration", finwire_lines=lines)
    assert values(
        result_df, "rating_year", "from_rating", "to_rating", "companies", "share"
    ) == [
        (2022, "AA", "AA", 2, 2 / 3),
        (2022, "AA", "B", 1, 1 / 3),
        (2022, "unrated", "unrated", 1, 1),
    ]


def test_gain_is_long_term_only_after_365_days(report):
    trades = [
        make_trade(1, "2021-01-01", 10),
        make_trade(2, "2022-01-01 23:00", 12),
        make_trade(3, "2022-01-02", 15),
    ]
    trades += [make_trade(4, "2021-03-01", 20), make_trade(5, "2021-04-01", 19)]
    changes = [
        make_holding(1, 1, 0, 10),
        make_holding(1, 2, 10, 7),
        make_holding(1, 3, 7, 0),
        make_holding(1, 3, 7, 0, seq_no=3),
    ]
    result_df = report(
        "realized_gains",
        trades=trades,
        holding_history=[
            *changes,
            make_holding(4, 5, -6, -2),
            make_holding(4, 5, -2, 2),
        ],
    )
    assert values(
        result_df,
        "tax_year",
        "disposals",
        "shares",
        "short_term_gain",
        "long_term_gain",
    ) == [
        (2021, 1, 4, 4, 0),
        (2022, 2, 10, 6, 35),
    ]


def test_positions_are_valued_at_latest_positive_close(report):
    trades = [
        make_trade(1, "2021-01-01", 10),
        make_trade(2, "2021-01-02", 20),
        make_trade(3, "2021-01-03"),
        make_trade(4, "2021-01-04", 3, 1, "B"),
    ]
    changes = [
        make_holding(1, 1, 0, 9),
        make_holding(1, 9, 9, 5),
        make_holding(2, 2, 0, -1),
        make_holding(3, 3, 2, 0),
        make_holding(4, 4, 0, 2),
    ]
    quotes = [
        make_quote("A", "2022-01-02", 11),
        make_quote("A", "2022-01-02", 12),
        make_quote("A", "2022-01-03", 0),
        make_quote("A", "2022-01-01", 7),
    ]
    result_df = report(
        "portfolio_valuation",
        trades=trades,
        holding_history=changes,
        daily_market=quotes,
    )
    assert values(
        result_df,
        "symbol",
        "lots",
        "quantity",
        "cost",
        "price_date",
        "market_value",
        "unrealized_gain",
    ) == [
        ("A", 2, 4, 30, parse_date("2022-01-02"), 48, 18),
        ("B", 1, 2, 6, None, None, None),
    ]


def test_value_at_risk_for_long_and_short_positions(spark):
    closes = {"A": (100, 50, 100, 75, 75), "B": (10, 20)}
    quotes = [
        make_quote(symbol, f"2022-01-0{n}", close)
        for symbol in closes
        for n, close in enumerate(closes[symbol], 1)
    ]
    position_rows = [
        (1, "A", D(100)),
        (1, "B", D(-10)),
        (2, "B", D(10)),
        (3, "C", D(5)),
        (4, "A", None),
    ]
    positions_df = make_df(
        spark,
        "account_id bigint, symbol string, market_value decimal(28,2)",
        position_rows,
    )
    risk_df = value_at_risk(
        positions_df, make_df(spark, "daily_market", quotes), tail_share=0.3
    )
    assert values(risk_df, *risk_df.columns) == [
        (1, 110, 25, 42.5),
        (2, 10, 0, 0),
        (3, 5, 0, 0),
    ]
    assert (
        values(
            value_at_risk(positions_df, make_df(spark, "daily_market", quotes[:1])),
            "value_at_risk",
        )
        == [None] * 3
    )


def test_wealth_is_attributed_to_current_account_owner(report):
    owner_change = {
        "feed": "Account",
        "batch_no": 2,
        "ca_id": 11,
        "c_id": 2,
        "st_id": "INAC",
    }
    watches = [
        make_watch(1, "A", "2022-01-01"),
        make_watch(1, "A", "2022-01-02"),
        make_watch(1, "B", "2022-01-01"),
    ]
    watches += [
        make_watch(1, "B", "2022-01-03", "CNCL", batch_no=3),
        make_watch(2, "A", "2022-01-05", "CNCL"),
    ]
    result_df = report(
        "customer_wealth_summary",
        customer_actions=[
            make_action("NEW", 1, 10, sent="C_TIER='3'"),
            make_action("ADDACCT", 1, 11),
            make_action("NEW", 2),
        ],
        change_records=[owner_change],
        cash_transactions=[
            make_payment(10, "2021-02-01", 5),
            make_payment(10, "2021-02-01", 5, seq_no=1),
            make_payment(11, "2021-02-01", -7),
        ],
        trades=[make_trade(1, "2021-03-01", account=10)],
        holding_history=[make_holding(1, 1, 0, 3)],
        daily_market=[make_quote("A", "2022-01-01", 20)],
        watch_history=[*watches, make_watch(2, "A", "2022-01-04", batch_no=2)],
    )
    assert values(result_df, *result_df.columns) == [
        (1, "ACTIVE", 3, 1, 1, 5, 60, 65, 1),
        (2, "ACTIVE", None, 1, 0, -7, 0, -7, 1),
    ]


def test_tied_brokers_share_rank_and_null_branches_form_one_partition(spark):
    commissions = [
        (1, 7, D(3)),
        (1, 7, D(2)),
        (2, 7, D(5)),
        (3, 8, D(4)),
        (3, 9, None),
        (4, 7, None),
        (None, 7, D(99)),
    ]
    completed_trades_df = make_df(
        spark,
        "broker_id bigint, customer_id bigint, commission decimal(10,2)",
        commissions,
    )
    brokers_df = make_df(
        spark,
        "broker_id bigint, branch string",
        [(1, "N"), (2, "N"), (3, None), (4, None)],
    )
    result_df = trading.rank_brokers(
        completed_trades_df.selectExpr("*", "1 AS quarter_id"), brokers_df
    )
    assert values(
        result_df,
        "broker_id",
        "trade_count",
        "customer_count",
        "commission",
        "firm_rank",
        "branch_rank",
    ) == [
        (1, 2, 1, 5, 1, 1),
        (2, 1, 1, 5, 1, 1),
        (3, 2, 2, 4, 3, 1),
        (4, 1, 1, 0, 4, 2),
    ]


def test_rollup_subtotals_count_distinct_accounts(spark):
    schema = "sk_company_id bigint, account_id bigint, quantity int, trade_price decimal(8,2), fee decimal(8,2)"
    trades = [
        (1, 7, 2, D(10), D(1)),
        (2, 7, 1, D(5), None),
        (3, 8, 1, D(100), None),
        (1, 9, 1, None, D(9)),
    ]
    result_df = trading.roll_up_turnover_by_industry(
        make_df(spark, schema, trades).selectExpr(
            "*", "2022 AS fiscal_year", "0.5 AS commission"
        ),
        make_df(
            spark,
            "sk_company_id bigint, industry_code string",
            [(1, "AA"), (2, "BB"), (3, "??")],
        ),
        make_df(spark, "code string, sector_id string", [("AA", "S"), ("BB", "S")]),
    )
    assert values(result_df, *result_df.columns) == [
        (0, 2022, "S", "AA", 1, 1, 20, 1.5),
        (0, 2022, "S", "BB", 1, 1, 5, 0.5),
        (0, 2022, "unknown", "unknown", 1, 1, 100, 0.5),
        (1, 2022, "S", None, 2, 1, 25, 2),
        (1, 2022, "unknown", None, 1, 1, 100, 0.5),
        (2, 2022, None, None, 3, 2, 125, 2.5),
        (3, None, None, None, 3, 2, 125, 2.5),
    ]


def test_status_transitions_follow_arrival_order(report):
    events = [
        (1, "00:10", "PNDG"),
        (2, "00:10", "PNDG"),
        (3, "00:10", "PNDG"),
        (1, "00:09", "CMPT"),
        (2, "00:10", "CMPT"),
    ]
    history = [
        {"th_t_id": n, "th_dts": moment(f"2022-01-01 {at}"), "th_st_id": status}
        for n, at, status in events
    ]
    trades = [
        make_trade(1, "2022-01-05"),
        make_trade(3, "2022-01-01 00:14", batch_no=2),
    ]
    result_df = report("trade_status_transitions", trade_history=history, trades=trades)
    assert values(result_df, *result_df.columns) == [
        ("PNDG", "CMPT", 3, 3, 1, 60, 240),
        ("START", "PNDG", 3, 3, 0, None, None),
    ]


def test_settlement_is_on_time_within_3_days_and_late_within_30(report):
    payment_times = [
        "2022-01-01",
        "2022-01-04",
        "2022-01-04 00:00:01",
        "2022-01-31",
        "2022-01-31 00:00:01",
        "2021-12-31 23:59:59",
    ]
    trades = [
        make_trade(n, "2022-01-01", account=n, t_qty=2, t_chrg=D(1))
        for n in range(len(payment_times))
    ]
    trades.append(
        make_trade(9, "2022-01-01", account=0, t_tt_id="TLS", t_qty=2, t_tax=D(1))
    )
    payments = [
        make_payment(account, at, -21) for account, at in enumerate(payment_times)
    ]
    result_df = report(
        "trade_settlement_check", trades=trades, cash_transactions=payments
    )
    assert values(
        result_df, "expected_amount", "outcome", "settled_at IS NULL", by="trade_id"
    ) == [
        *[(-21, "on_time", False)] * 2,
        *[(-21, "late", False)] * 2,
        *[(-21, "missing", True)] * 2,
        (19, "missing", True),
    ]


def test_price_is_off_market_above_10_percent_deviation(report):
    prices = [
        ("2022-01-01", "10"),
        ("2022-01-02", "11"),
        ("2022-01-03", "11.01"),
        ("2022-01-03", "8.99"),
    ]
    trades = [
        make_trade(trade_id, *date_and_price)
        for trade_id, date_and_price in enumerate(prices)
    ]
    quotes = [
        make_quote("A", "2022-01-02", 10),
        make_quote("A", "2022-01-03", 0),
        make_quote("A", "2022-01-04", 11),
    ]
    result_df = report("trade_price_against_quote", trades=trades, daily_market=quotes)
    assert values(
        result_df, "close_price", "round(deviation, 4)", "off_market", by="trade_id"
    ) == [
        (None, None, None),
        (10, 0.1, False),
        (10, 0.101, True),
        (10, -0.101, True),
    ]


def test_watch_conversion_requires_later_trade_within_30_days(report):
    trade_times = {"A": "2022-01-31", "B": "2022-01-31 00:00:01", "C": "2022-01-01"}
    result_df = report(
        "watch_to_trade_conversion",
        customer_actions=[make_action("NEW", 5, 1), make_action("NEW", 6, 2)],
        trades=[
            make_trade(trade_id, at, symbol=symbol)
            for trade_id, (symbol, at) in enumerate(trade_times.items())
        ],
        watch_history=[
            *(make_watch(5, symbol, "2022-01-01") for symbol in trade_times),
            make_watch(6, "A", "2022-01-30"),
        ],
    )
    assert values(result_df, *result_df.columns) == [
        ("A", 2, 1, 0.5, 720),
        ("B", 1, 0, 0, None),
        ("C", 1, 0, 0, None),
    ]


def test_late_and_corrected_quotes_cause_drift_for_365_days(report):
    quotes = [
        make_quote("A", "2021-12-31", 5),
        make_quote("A", "2022-01-01", 5),
        make_quote("A", "2021-01-01", 9, batch_no=2),
    ]
    quotes += [
        make_quote("B", "2022-01-01", 5, low=1),
        make_quote("B", "2022-01-01", 5, low=4, batch_no=3),
    ]
    result_df = report("incremental_rebuild_drift", daily_market=quotes)
    assert values(result_df, *result_df.columns) == [
        ("A", parse_date("2021-12-31"), 1, 5, 9, 5, 5),
        ("B", parse_date("2022-01-01"), 3, 5, 5, 1, 4),
    ]


def test_drift_over_50_batches_uses_latest_row_per_day_and_single_join(spark):
    batches = range(1, 51)
    quotes = [
        make_quote("A", "2022-01-01", 100 - batch, low=1, batch_no=batch, seq_no=batch)
        for batch in batches
    ]
    quotes.append(make_quote("A", "2022-01-02", 5, batch_no=1, seq_no=0))
    ranges = [
        ("A", parse_date("2022-01-01"), batch, 100 - batch, 1) for batch in batches
    ]
    ranges.append(("A", parse_date("2022-01-02"), 1, 99, 1))
    stored_df = make_df(
        spark,
        "symbol string, quote_date date, batch_no int, high_52w int, low_52w int",
        ranges,
    )
    result_df = find_range_drift(stored_df, make_df(spark, "daily_market", quotes))
    assert values(result_df, *result_df.columns) == [
        ("A", parse_date("2022-01-02"), 1, 99, 50, 1, 1)
    ]
    assert get_physical_plan(result_df).count("Join ") == 1


def test_holding_chain_check_flags_quantity_discontinuities(report):
    changes = [
        make_holding(1, 1, 0, 9),
        make_holding(1, 1, 0, 9, seq_no=1),
        make_holding(1, 2, 9, 5),
        make_holding(1, 3, 4, 0),
        make_holding(2, 4, 3, 0),
    ]
    result_df = report("holding_chain_check", holding_history=changes)
    assert values(
        result_df, "seq_no", "previous_seq_no", "expected_before", "stated_before"
    ) == [(4, 3, 5, 4), (5, None, 0, 3)]


def test_duplicate_keys_are_detected_per_batch(report):
    quotes = [
        make_quote("A", "2022-01-01", 5),
        make_quote("A", "2022-01-01", 6),
        make_quote("A", "2022-01-01", 7, batch_no=2),
    ]
    trades = [make_trade(1, "2022-01-01", seq_no=1)] * 2 + [
        make_trade(2, "2022-02-01", batch_no=2)
    ] * 2
    result_df = report("duplicate_key_check", daily_market=quotes, trades=trades)
    assert values(result_df, *result_df.columns) == [
        ("daily_market", 1, "A|2022-01-01", 2, 2),
        ("trades", 1, "1", 2, 1),
    ]


def test_foreign_key_is_orphaned_only_if_missing_from_all_batches(report):
    result_df = report(
        "foreign_key_check",
        customer_actions=[make_action("NEW", 5, 1)],
        change_records=[{"feed": "Account", "batch_no": 3, "ca_id": 2, "c_id": 6}],
        finwire_lines=[make_news_record("20200101", "SEC", symbol="A")],
        cash_transactions=[
            make_payment(2, "2022-01-01", 1),
            *(make_payment(3, "2022-01-01", 1, batch_no=n) for n in (3, 2)),
        ],
        watch_history=[make_watch(6, "a", "2022-01-01")],
        trades=[make_trade(7, "2022-01-01"), make_trade(8, "2022-02-01", batch_no=2)],
        holding_history=[make_holding(7, 8, 0, 1)],
    )
    assert values(result_df, *result_df.columns) == [
        ("cash_transactions.ct_ca_id", "3", 2, 2),
        ("holding_history.hh_h_t_id", "7", 1, 1),
        ("watch_history.w_c_id", "6", 1, 1),
        ("watch_history.w_s_symb", "a", 1, 1),
    ]


def test_same_day_and_backdated_changes_supersede_versions(report):
    change_days = {1: (1, 2, 3), 2: (1, 1, 2), 3: (1, 4, 5, 2)}
    actions = [
        make_action("UPDCUST", customer, at=f"2021-01-0{n}")
        for customer in change_days
        for n in change_days[customer]
    ]
    result_df = report("version_history_check", customer_actions=actions)
    assert values(result_df, *result_df.columns) == [
        ("customer", "2", 3, 1, 0, 1),
        ("customer", "3", 4, 0, 1, 2),
    ]


def test_no_earnings_alerts_report_each_cause_of_missing_pe_ratio(report):
    lines = [
        make_news_record("20200101", "CMP", company_id=company) for company in "123"
    ]
    lines += [
        make_news_record("20200102", "SEC", symbol=symbol, company_ref=company)
        for symbol, company in zip("BCDEF", "91233")
    ]
    filings = [("1", "2020", "1"), ("2", "2021", "0"), ("3", "2021", "1")]
    lines += [
        make_news_record(
            "20211231", "FIN", company_ref=c, fi_year=y, fi_quarter="4", basic_eps=eps
        )
        for c, y, eps in filings
    ]
    quotes = [make_quote(symbol, "2022-01-01", 5) for symbol in "ABCDF"] + [
        make_quote("E", "2022-01-01", 5, dm_close=None)
    ]
    result_df = report("no_earnings_alerts", finwire_lines=lines, daily_market=quotes)
    assert values(result_df, "cause", by="symbol") == [
        "no_security",
        "no_company",
        "no_filings",
        "zero_earnings",
        "no_price",
    ]


def test_audit_customer_account_counts(report):
    birth_dates = ("1922-01-27", "1922-01-28", "2022-01-28", "2022-01-29")
    actions = [
        make_action("NEW", 1, 1, sent=f"C_TIER='1' C_DOB='{dob}'")
        for dob in birth_dates
    ]
    actions += [
        make_action("NEW", 2),
        make_action("UPDCUST", 2),
        make_action("UPDCUST", 2, sent="C_TIER='4'"),
        make_action("CLOSEACCT", 1, 1),
    ]
    changes = [
        {"feed": feed, "batch_no": 2, "cdc_flag": "U", "st_id": "INAC", "c_tier": 3}
        for feed in ("Customer", "Account")
    ]
    result_df = report(
        "audit_customer_account_counts",
        customer_actions=actions,
        change_records=changes,
    )
    assert result_df.count() == 3 * 9
    assert values(result_df.filter("total > 0"), "batch_no", "attribute", "total") == [
        (1, "CA_CLOSEACCT", 1),
        (1, "C_DOB_TO", 1),
        (1, "C_DOB_TY", 1),
        (1, "C_NEW", 5),
        (1, "C_TIER_INV", 2),
        (1, "C_UPDCUST", 2),
        (2, "CA_CLOSEACCT", 1),
        (2, "C_INACT", 1),
    ]


def test_audit_finwire_counts(report):
    lines = [
        *[make_news_record("20200101", "CMP")] * 3,
        make_news_record("20200230", "SEC"),
        make_news_record("20200230", "XYZ"),
    ]
    result_df = report(
        "audit_finwire_counts",
        finwire_lines=[*lines, make_news_record("20200101", "CMP", "FINWIRE2020Q2")],
    )
    assert values(result_df, *result_df.columns) == [
        ("FINWIRE2020Q1", 5, 3, 1, 0, 1, 1, 2),
        ("FINWIRE2020Q2", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_audit_feed_counts(report):
    prospect_rows = [("A", "Ode", 1), ("A", "Ode", 2), ("A", "Ode", 2), ("B", "Bee", 2)]
    result_df = report(
        "audit_feed_counts",
        hr_employees=[{"employee_id": 1, "job_code": 314}, {"employee_id": 2}],
        prospects=[
            {"agency_id": agency, "last_name": name, "batch_no": batch}
            for agency, name, batch in prospect_rows
        ],
        change_records=[
            {
                "feed": "Customer",
                "batch_no": 2,
                "c_id": 1,
                "st_id": "ACTV",
                "c_l_name": "ODE",
            }
        ],
        watch_history=[
            make_watch(1, "A", "2022-01-01", kind, batch_no=3)
            for kind in ("ACTV", "CNCL")
        ],
    )
    assert values(result_df.filter("total > 0"), "batch_no", "attribute", "total") == [
        (1, "HR_BROKERS", 1),
        (1, "P_NEW", 1),
        (1, "P_RECORDS", 1),
        (2, "P_C_MATCHING", 1),
        (2, "P_NEW", 1),
        (2, "P_RECORDS", 3),
        (3, "WH_ACTIVE", 1),
        (3, "WH_RECORDS", 2),
    ]


def test_audit_reconciliation_reports_each_outcome(report):
    declared_totals = [
        "1,,WH_RECORDS,1",
        "1,,WH_RECORDS,1",
        "1,,WH_ACTIVE,5",
        "1,,WH_OTHER,7",
        "1,,WH_DUP,-1",
        "2,,WH_ACTIVE,",
    ]
    lines = [
        {"file_name": "WatchHistory_audit.csv", "line": f"FactWatches,{line},"}
        for line in declared_totals
    ]
    result_df = report(
        "audit_reconciliation",
        static_lines=STATIC_LINES + lines,
        watch_history=[make_watch(1, "A", "2022-01-01")] * 2,
    )
    assert values(
        result_df.filter("data_set = 'FactWatches' AND batch_no < 3"),
        "batch_no",
        "attribute",
        "difference",
        "outcome",
    ) == [
        (1, "WH_ACTIVE", -3, "mismatch"),
        (1, "WH_OTHER", None, "not_counted"),
        (1, "WH_RECORDS", 0, "match"),
        (2, "WH_ACTIVE", None, "not_declared"),
        (2, "WH_RECORDS", None, "not_declared"),
    ]


def test_fact_is_early_arriving_only_before_first_effective_date(report):
    payments = [
        make_payment(1, at, 1)
        for at in ("2021-01-02", "2021-01-04 23:59:59", "2021-01-05")
    ] + [make_payment(2, "2020-01-01", 1)]
    actions = [
        make_action("NEW", 5, 1, "2021-01-09"),
        make_action("UPDACCT", 5, 1, "2021-01-05 12:00"),
    ]
    result_df = report(
        "early_arriving_facts", customer_actions=actions, cash_transactions=payments
    )
    assert values(result_df, *result_df.columns) == [
        (
            "cash_transactions.ct_ca_id",
            "1",
            parse_date("2021-01-05"),
            2,
            parse_date("2021-01-02"),
        )
    ]


def test_record_is_due_in_first_batch_on_or_after_event_date(report):
    dates_and_batches = [
        ("2022-01-28", 1),
        ("2022-01-29", 1),
        ("2022-01-29", 2),
        ("2022-01-28", 3),
        ("2022-02-28", 3),
        ("2022-03-01", 3),
    ]
    result_df = report(
        "late_delivery_report",
        cash_transactions=[
            make_payment(1, at, 1, batch_no=batch) for at, batch in dates_and_batches
        ],
    )
    assert values(result_df, *result_df.columns[1:]) == [
        (1, 2, 0, 1, None, 0),
        (2, 1, 0, 0, None, 0),
        (3, 3, 2, 0, parse_date("2022-01-28"), 59),
    ]


def test_reports_length_not_blank_and_unique_violations(spark):
    rows_by_table = {
        "dim_customer": [
            {"sk_customer_id": 1, "phone2": "5" * 30},
            {"sk_customer_id": 1, "phone2": "5" * 31},
        ],
        "dim_company": [
            {"sk_company_id": 1, "name": ""},
            {"sk_company_id": 2, "name": "Acme"},
        ],
    }
    tables = {
        name: spark.createDataFrame(make_arrow_table(TABLES[name].columns, rows))
        for name, rows in rows_by_table.items()
    }
    violations_df = (
        check_constraints(tables)
        .union(check_unique_keys(tables))
        .filter("violations > 0 AND rule <> 'not_null'")
    )
    assert values(violations_df, *violations_df.columns) == [
        ("dim_company", "name", "not_blank", 2, 1),
        ("dim_customer", "phone2", "length", 2, 1),
        ("dim_customer", "sk_customer_id", "unique", 2, 1),
    ]


def test_performance_values_shares_from_next_trading_day_at_latest_close(report):
    def make_minimal_trade(trade_id, symbol, at):
        return {"t_id": trade_id, "t_ca_id": 1, "t_s_symb": symbol, "t_dts": moment(at)}

    def make_holding_change(trade_id, qty_delta, **overrides):
        return {
            "hh_t_id": trade_id,
            "hh_before_qty": 5,
            "hh_after_qty": 5 + qty_delta,
            **overrides,
        }

    closes = [
        ("A", "01-27", "10"),
        ("A", "01-28", "11"),
        ("A", "01-31", "0"),
        ("A", "03-01", "22"),
    ]
    closes += [
        ("A", "03-02", "99"),
        ("B", "01-31", "5"),
        ("B", "03-02", "4"),
        ("C", "04-01", "1"),
    ]
    result_df = report(
        "account_performance",
        trades=[
            make_minimal_trade(1, "A", "2022-01-27"),
            make_minimal_trade(2, "B", "2022-01-01"),
            make_minimal_trade(3, "A", "2022-03-01"),
        ],
        holding_history=[
            make_holding_change(1, 10),
            make_holding_change(1, 10, seq_no=1),
            make_holding_change(2, -18),
            make_holding_change(3, -10),
            make_holding_change(4, 1000),
        ],
        daily_market=[
            make_quote(symbol, f"2022-{date}", close) for symbol, date, close in closes
        ],
    )
    assert values(
        result_df,
        "month(month_start)",
        "days_invested",
        "gain",
        "round(growth, 9)",
        by="month_start",
    ) == [
        (1, 2, 10, 1.1),
        (3, 2, 110 + 18, round(1.55 * 1.2, 9)),
        (4, 1, 0, 1),
    ]
