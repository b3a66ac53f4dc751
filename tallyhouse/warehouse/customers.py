"""Customer dimension, built from partial XML updates and extended with full-row change records."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of
from tallyhouse.functions.parsing import empty_to_null, to_date, to_number
from tallyhouse.functions.people import (
    activity_status,
    format_phone,
    match_key,
    normalize_gender,
)
from tallyhouse.operators.joins import decode
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.relational import with_columns, get_earliest_per_key, project
from tallyhouse.operators.scan import forward_fill
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.operators.versions import build_history
from tallyhouse.sources.actions import with_action_fields
from tallyhouse.sources.feeds import PHONE_PARTS
from tallyhouse.warehouse.prospects import tag_prospects

IS_CUSTOMER_ACTION = "action_type IN ('NEW', 'UPDCUST', 'INACT')"


def _build_phone_expr(column: str) -> str:
    return empty_to_null(format_phone(*(f"{column}.{part}" for part in PHONE_PARTS)))


# Maps each customer attribute to the SQL expression that reads it from a change feed record.
_CHANGE_RECORD_EXPRS = {
    "tax_id": empty_to_null("c_tax_id"),
    "last_name": empty_to_null("c_l_name"),
    "first_name": empty_to_null("c_f_name"),
    "middle_initial": empty_to_null("c_m_name"),
    "gender": normalize_gender("c_gndr"),
    "tier": "c_tier",
    "dob": "c_dob",
    "address_line1": empty_to_null("c_adline1"),
    "address_line2": empty_to_null("c_adline2"),
    "postal_code": empty_to_null("c_zipcode"),
    "city": empty_to_null("c_city"),
    "state_prov": empty_to_null("c_state_prov"),
    "country": empty_to_null("c_ctry"),
    "phone1": _build_phone_expr("c_phone_1"),
    "phone2": _build_phone_expr("c_phone_2"),
    "phone3": _build_phone_expr("c_phone_3"),
    "email1": empty_to_null("c_prim_email"),
    "email2": empty_to_null("c_alt_email"),
    "national_tax_code": empty_to_null("c_nat_tx_id"),
    "local_tax_code": empty_to_null("c_lcl_tx_id"),
}
ATTRIBUTES = tuple(_CHANGE_RECORD_EXPRS)
TAX_CODE_COLUMNS = ("national_tax_code", "local_tax_code")

# Attributes whose raw action text must be cast or normalized before it is stored.
_ACTION_PARSE_EXPRS = {
    "gender": normalize_gender("gender"),
    "tier": to_number("tier", "int"),
    "dob": to_date("dob"),
}


def build_customer_versions(
    actions: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build one version per customer action, with its status and the requested ``attributes``.

    A missing field is forward-filled and an empty field clears the value, except that tax codes
    are never cleared. Updates inherit the status, so they do not reactivate an inactive customer.
    XML parsing is skipped if ``attributes`` is empty.
    """
    changes = project(
        actions.filter(IS_CUSTOMER_ACTION),
        "action_no",
        customer_id="c_id",
        effective_date=date_of("action_ts"),
        status="CASE action_type WHEN 'NEW' THEN 'ACTIVE' WHEN 'INACT' THEN 'INACTIVE' END",
        body="if(action_type = 'INACT', NULL, body)",
    )
    partial_updates = (
        with_action_fields(changes, attributes).drop("well_formed")
        if attributes
        else changes.drop("body")
    )
    fill_exprs = {
        name: forward_fill(empty_to_null(name) if name in TAX_CODE_COLUMNS else name)
        for name in attributes
    }
    history = build_history(
        partial_updates,
        "customer_id",
        ["action_no"],
        status=forward_fill("status"),
        **fill_exprs,
    )
    typed_history = with_columns(
        history,
        **{
            name: _ACTION_PARSE_EXPRS.get(name, empty_to_null(name))
            for name in attributes
        },
    )
    return with_surrogate_keys(
        typed_history, "sk_customer_id", ["customer_id", "version"]
    )


def parse_customer_updates(
    records: DataFrame,
    effective_date: datetime.date | None = None,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Map change records to the column names used by ``build_customer_versions``.

    Each record is a full row, so nothing is forward-filled. Records take effect on
    ``effective_date`` if given, and otherwise on the date in their ``batch_date`` column.
    """
    return project(
        records,
        "batch_no",
        "seq_no",
        customer_id="c_id",
        effective_date=f"DATE'{effective_date}'" if effective_date else "batch_date",
        status=activity_status("st_id"),
        **{name: _CHANGE_RECORD_EXPRS[name] for name in attributes},
    )


def enrich_customers(
    versions: DataFrame, tax_rates: DataFrame, prospects: DataFrame
) -> DataFrame:
    """Add tax names and rates to all versions, and prospect attributes to current versions.

    If several prospects match the customer's name and address, the one with the lowest agency ID is used.
    """
    for level in ("national", "local"):
        tax_columns = {f"{level}_tax_name": "name", f"{level}_tax_rate": "rate"}
        versions = decode(versions, f"{level}_tax_code", tax_rates, **tax_columns)
    prospect_attributes = project(
        tag_prospects(prospects),
        "match_key",
        "agency_id",
        "credit_rating",
        "net_worth",
        marketing_nameplate=empty_to_null("marketing_nameplate"),
    )
    prospect_lookup = materialize_if_large(
        get_earliest_per_key(prospect_attributes, ["match_key"], ["agency_id"])
    )
    return versions.join(
        prospect_lookup, F.expr(f"is_current AND {match_key()} = match_key"), "left"
    ).drop("match_key")
