"""Tests for the warehouse tables' business rules, using hand-computed cases and synthetic XML."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.operators.relational import with_columns
from tallyhouse.warehouse import accounts, cash, customers, market
from tests.helpers import parse_date, make_df, moment, values


def _make_actions(spark, *actions: tuple):
    """Build one customer's actions on consecutive days from (action type, account ID, XML body) tuples."""
    rows = [
        (seq_no, action_type, moment(f"2020-01-{seq_no:02}"), 1, account_id, None, body)
        for seq_no, (action_type, account_id, body) in enumerate(actions, 1)
    ]
    return make_df(spark, "customer_actions", rows)


@pytest.fixture
def no_dates(spark):
    return make_df(spark, "sk_date_id bigint, date_value date", [])


def test_field_is_forward_filled_if_missing_cleared_if_empty_and_set_otherwise(spark):
    email_elements = [
        "<C_PRIM_EMAIL>a</C_PRIM_EMAIL>",
        "",
        "<C_PRIM_EMAIL/>",
        "",
        "<C_PRIM_EMAIL>b</C_PRIM_EMAIL>",
    ]
    actions_df = _make_actions(
        spark,
        *(
            (
                "UPDCUST",
                None,
                f"<Customer><ContactInfo>{element}</ContactInfo></Customer>",
            )
            for element in email_elements
        ),
    )
    assert values(
        customers.build_customer_versions(actions_df), "email1", by="version"
    ) == ["a", "a", None, None, "b"]


def test_update_does_not_reactivate_customer(spark):
    actions_df = _make_actions(
        spark,
        *(
            (action_type, None, None)
            for action_type in ("UPDCUST", "NEW", "INACT", "UPDCUST")
        ),
    )
    assert values(
        customers.build_customer_versions(actions_df, ()), "status", by="version"
    ) == [None, "ACTIVE", "INACTIVE", "INACTIVE"]


def test_customer_deactivation_closes_previously_opened_accounts(spark):
    actions = [
        ("NEW", 1),
        ("ADDACCT", 2),
        ("CLOSEACCT", 2),
        ("INACT", None),
        ("ADDACCT", 3),
    ]
    versions_df = accounts.account_versions(
        _make_actions(spark, *((*action, None) for action in actions))
    )
    current_rows = values(
        versions_df.filter("is_current"), "account_id", "version", "status"
    )
    assert current_rows == [(1, 2, "INACTIVE"), (2, 3, "INACTIVE"), (3, 1, "ACTIVE")]


def test_account_version_references_first_customer_version_valid_through_its_end(spark):
    actions_df = _make_actions(
        spark,
        ("NEW", 1, None),
        ("UPDACCT", 1, None),
        ("UPDCUST", None, None),
        ("UPDACCT", 1, None),
    )
    actions_df = with_columns(
        actions_df, action_ts="least(action_ts, TIMESTAMP_NTZ'2020-01-03 00:00:00')"
    )
    brokers_df = make_df(spark, "broker_id bigint, sk_broker_id bigint", [])
    accounts_df = accounts.build_accounts(
        accounts.account_versions(actions_df),
        customers.build_customer_versions(actions_df, ()),
        brokers_df,
    )
    assert values(accounts_df, "customer_version", by="version") == [1, 1, 2]


def test_overflowing_balance_is_null_and_does_not_affect_other_balances(
    spark, no_dates
):
    max_amount = Decimal("9999999999999.99")
    amounts = [
        ("01", max_amount),
        ("02", max_amount),
        ("02", max_amount),
        ("03", -max_amount),
        ("04", -max_amount),
        ("04", None),
    ]
    transactions = [
        {"ct_ca_id": 1, "ct_dts": moment(f"2020-01-{day}"), "ct_amt": amount}
        for day, amount in amounts
    ]
    versions_df = accounts.account_versions(_make_actions(spark, ("NEW", 1, None)))
    accounts_df = with_columns(
        versions_df, sk_account_id="0", sk_customer_id="0", customer_version="1"
    )
    balances_df = cash.build_balances(
        make_df(spark, "cash_transactions", transactions), accounts_df, no_dates
    )
    assert values(balances_df, "day_total", "cash", by="balance_date") == [
        (max_amount, max_amount),
        (None, None),
        (-max_amount, None),
        (-max_amount, max_amount),
    ]


@pytest.mark.parametrize(
    ("company", "expected"),
    [("sk_company_id", Decimal("1.50")), ("company_id", Decimal("2.50"))],
)
def test_trailing_eps_sums_previous_four_quarters(spark, company, expected):
    filings_df = make_df(
        spark,
        "company_id int, sk_company_id int, fi_year int, fi_quarter int, basic_eps decimal(10,2)",
        [
            (1, 10, 2015, 1, Decimal(7)),
            (1, 10, 2015, 2, Decimal(1)),
            (1, 11, 2016, 1, Decimal("1.5")),
            (1, 11, 2016, 2, Decimal(9)),
        ],
    )
    quote_df = make_df(
        spark,
        "company_id int, sk_company_id int, quote_date date",
        [(1, 11, parse_date("2016-05-02"))],
    )
    assert values(
        market.join_trailing_eps(quote_df, filings_df, company), "trailing_eps"
    ) == [expected]
