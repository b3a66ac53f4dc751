"""Business rules for customers and prospects."""

from __future__ import annotations

from tallyhouse.functions.parsing import empty_to_null

MATCH_COLUMNS = (
    "last_name",
    "first_name",
    "address_line1",
    "address_line2",
    "postal_code",
)

# Marketing tags in nameplate order, each mapped to the condition under which it applies.
MARKETING_TAGS = {
    "HighValue": "{net_worth} > 1000000 OR {income} > 200000",
    "Expenses": "{number_children} > 3 OR {number_credit_cards} > 5",
    "Boomer": "{age} > 45",
    "MoneyAlert": "{income} < 50000 OR {credit_rating} < 600 OR {net_worth} < 100000",
    "Spender": "{number_cars} > 3 OR {number_credit_cards} > 7",
    "Inherited": "{age} < 25 AND {net_worth} > 1000000",
}
PROSPECT_NUMERIC_COLUMNS = (
    "income",
    "net_worth",
    "age",
    "credit_rating",
    "number_cars",
    "number_children",
    "number_credit_cards",
)


def format_phone(country: str, area: str, local: str, extension: str) -> str:
    """``+1 (415) 5550100``, as far as the parts go, or '' without a local number.

    A country code is shown only with an area code, and the extension follows with no separator.
    """
    country, area, local = map(empty_to_null, (country, area, local))
    prefix = f"coalesce('+' || {country} || ' ', '') || '(' || {area} || ') '"
    return (
        f"coalesce(coalesce({prefix}, '') || {local} || coalesce({extension}, ''), '')"
    )


def normalize_gender(gender: str) -> str:
    """Normalize gender to F or M (case-insensitive), U for any other value, or null if empty or null."""
    return (
        f"CASE WHEN {gender} IN ('F', 'f') THEN 'F' WHEN {gender} IN ('M', 'm') THEN 'M' "
        f"WHEN {gender} <> '' THEN 'U' END"
    )


def activity_status(code: str) -> str:
    """Map a change record's status code to a customer or account status."""
    return f"CASE {code} WHEN 'ACTV' THEN 'ACTIVE' WHEN 'INAC' THEN 'INACTIVE' END"


def match_key() -> str:
    """Build a case-insensitive key for matching people by name and address, from the ``MATCH_COLUMNS``."""
    return f"upper(concat_ws('', {', '.join(MATCH_COLUMNS)}))"


def marketing_nameplate() -> str:
    """Return a prospect's marketing tags joined by '+', based on the ``PROSPECT_NUMERIC_COLUMNS``.

    Agencies send 0 for unknown values, so zeros are treated as null and never trigger a tag.
    """
    column_exprs = {
        column: f"nullif({column}, 0)" for column in PROSPECT_NUMERIC_COLUMNS
    }
    tags = (
        f"CASE WHEN {condition.format(**column_exprs)} THEN '{tag}' END"
        for tag, condition in MARKETING_TAGS.items()
    )
    return f"concat_ws('+', {', '.join(tags)})"
