"""Alerts for suspicious records. Alerts never prevent a record from being loaded."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.market import is_valid_rating, pe_ratio
from tallyhouse.functions.parsing import to_date
from tallyhouse.operators.relational import (
    with_columns,
    get_earliest_per_key,
    get_latest_per_key,
    project,
    union_all,
)
from tallyhouse.operators.versions import join_current_version, join_version_as_of
from tallyhouse.sources.actions import with_action_fields
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.warehouse.companies import SECURITY_REF_COLUMNS, parse_valid_companies
from tallyhouse.warehouse.market import join_trailing_eps, rename_quote_columns

VALID_TIERS = ("1", "2", "3")
DOB_TOO_OLD = "dob < add_months(batch_date, -12 * 100)"
DOB_IN_FUTURE = "dob > batch_date"


class Alert(NamedTuple):
    """An alert rule: its trigger condition, message text and the labelled values that identify the record."""

    condition: str
    text: str
    details: dict[str, str]

    @property
    def data(self) -> str:
        """The SQL expression that formats the details as ``LABEL = value, LABEL = value``."""
        return " || ', ' || ".join(
            f"'{label} = ' || CAST({value} AS string)"
            for label, value in self.details.items()
        )


# Alerts written to the message log. Log consumers search for these exact texts and labels.
CUSTOMER_ALERTS = (
    Alert(
        f"tier <> '' AND tier NOT IN {VALID_TIERS}",
        "Invalid customer tier",
        {"C_ID": "c_id", "C_TIER": "tier"},
    ),
    Alert(
        f"{DOB_TOO_OLD} OR {DOB_IN_FUTURE}",
        "DOB out of range",
        {"C_ID": "c_id", "C_DOB": "dob"},
    ),
)
COMPANY_ALERTS = (
    Alert(
        f"NOT {is_valid_rating('sp_rating')}",
        "Invalid SPRating",
        {"CO_ID": "company_id", "CO_SP_RATE": "sp_rating"},
    ),
)
TRADE_ALERTS = (
    Alert(
        "t_comm > t_trade_price * t_qty",
        "Invalid trade commission",
        {"T_ID": "t_id", "T_COMM": "t_comm"},
    ),
    Alert(
        "t_chrg > t_trade_price * t_qty",
        "Invalid trade fee",
        {"T_ID": "t_id", "T_CHRG": "t_chrg"},
    ),
)
QUOTE_ALERTS = (
    Alert("pe_ratio IS NULL", "No earnings for company", {"DM_S_SYMB": "symbol"}),
)


def generate_alerts(
    df: DataFrame, alerts: Sequence[Alert], *passthrough_columns: str
) -> DataFrame:
    """Return one row per record and triggered rule, with ``message_text`` and ``message_data``."""
    stack_args = ", ".join(
        f"'{alert.text}', CASE WHEN {alert.condition} THEN {alert.data} END"
        for alert in alerts
    )
    evaluated = df.selectExpr(
        *passthrough_columns,
        f"stack({len(alerts)}, {stack_args}) AS (message_text, message_data)",
    )
    return evaluated.filter("message_data IS NOT NULL")


def extract_action_alert_fields(actions: DataFrame) -> DataFrame:
    """Extract the tier and birth date from each NEW or UPDCUST action, without forward-filling."""
    customer_actions = project(
        actions.filter("action_type IN ('NEW', 'UPDCUST')"),
        "action_no",
        "action_type",
        "c_id",
        "body",
    )
    parsed = with_action_fields(customer_actions, ["tier", "dob"])
    return project(
        parsed,
        "action_type",
        "c_id",
        "tier",
        dob=to_date("dob"),
        source_no="action_no",
        batch_no=str(HISTORICAL_BATCH),
    )


def extract_change_alert_fields(records: DataFrame) -> DataFrame:
    """Extract the tier and birth date from customer change records, named as in ``extract_action_alert_fields``."""
    return project(
        records,
        "cdc_flag",
        "st_id",
        "c_id",
        "batch_no",
        tier="CAST(c_tier AS string)",
        dob="c_dob",
        source_no="seq_no",
    )


def generate_customer_alerts(alert_fields: DataFrame) -> DataFrame:
    """Flag tiers other than 1 to 3, and birth dates after ``batch_date`` or over 100 years before it."""
    return generate_alerts(alert_fields, CUSTOMER_ALERTS, "batch_no", "source_no")


def generate_rating_alerts(lines: DataFrame) -> DataFrame:
    """Flag company records with an invalid S&P credit rating."""
    return generate_alerts(
        parse_valid_companies(lines),
        COMPANY_ALERTS,
        "line_no",
        f"{HISTORICAL_BATCH} AS batch_no",
    )


def generate_stored_trade_alerts(trades: DataFrame) -> DataFrame:
    """Flag trade dimension rows whose commission or fee exceeds the trade value."""
    renamed = project(
        trades,
        t_id="trade_id",
        t_trade_price="trade_price",
        t_qty="quantity",
        t_comm="commission",
        t_chrg="fee",
    )
    return generate_alerts(renamed, TRADE_ALERTS)


def generate_trade_record_alerts(records: DataFrame, history: DataFrame) -> DataFrame:
    """Generate trade alerts without a load, using the record that each batch would store for a trade."""
    key = ["batch_no", "t_id"]
    charges = project(
        records, *key, "seq_no", "t_trade_price", "t_qty", "t_comm", "t_chrg"
    )
    historical = get_earliest_per_key(
        charges.filter(f"batch_no = {HISTORICAL_BATCH}"), key, ["seq_no"]
    )
    incremental = get_latest_per_key(
        charges.filter(f"batch_no > {HISTORICAL_BATCH}"), key, ["seq_no"]
    )
    historical, incremental = (
        generate_alerts(df, TRADE_ALERTS, "batch_no", "t_id AS trade_id")
        for df in (historical, incremental)
    )
    return incremental.unionByName(
        historical.join(
            project(history, trade_id="th_t_id").distinct(), "trade_id", "left_semi"
        )
    )


def explain_missing_earnings(
    feed: DataFrame, securities: DataFrame, financials: DataFrame
) -> DataFrame:
    """Return an alert with a ``cause`` for every quote, in any batch, that has no P/E ratio."""
    quotes = rename_quote_columns(feed)
    historical = quotes.filter(f"batch_no = {HISTORICAL_BATCH}")
    incremental = quotes.filter(f"batch_no > {HISTORICAL_BATCH}")
    joined = union_all(
        [
            join_version_as_of(
                historical, securities, "symbol", "quote_date", *SECURITY_REF_COLUMNS
            ),
            join_current_version(
                incremental, securities, "symbol", *SECURITY_REF_COLUMNS
            ),
        ]
    )
    classified = with_columns(
        join_trailing_eps(joined, financials),
        pe_ratio=pe_ratio("close_price", "trailing_eps"),
        cause="""CASE WHEN security_version IS NULL THEN 'no_security'
                      WHEN company_version IS NULL THEN 'no_company'
                      WHEN trailing_eps IS NULL THEN 'no_filings'
                      WHEN trailing_eps = 0 THEN 'zero_earnings'
                      ELSE 'no_price' END""",
    )
    return generate_alerts(
        classified, QUOTE_ALERTS, "batch_no", "seq_no", "symbol", "quote_date", "cause"
    )
