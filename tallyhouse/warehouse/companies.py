"""Company, security and quarterly financial tables built from the newswire feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.functions.market import is_low_grade, is_valid_rating
from tallyhouse.functions.parsing import is_all_digits, to_id
from tallyhouse.operators.joins import decode, get_min_effective_value
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.operators.versions import build_history, get_validity_periods
from tallyhouse.sources.newswire import (
    POSTED_AT,
    RECORD_TYPE,
    parse_company_records,
    build_field_exprs,
    parse_financial_records,
    parse_security_records,
)

_FILE_ORDER_COLUMNS = ("file_name", "line_no")

# A valid record has a posting timestamp. Company and security records also need their natural key.
IS_VALID_RECORD = f"""CASE {RECORD_TYPE}
    WHEN 'CMP' THEN {POSTED_AT} IS NOT NULL AND {build_field_exprs("CMP")["company_id"]} IS NOT NULL
    WHEN 'SEC' THEN {POSTED_AT} IS NOT NULL AND {build_field_exprs("SEC")["symbol"]} <> ''
    WHEN 'FIN' THEN {POSTED_AT} IS NOT NULL END"""

# Columns that a fact row copies from the security version it references.
SECURITY_REF_COLUMNS = (
    "sk_security_id",
    "version AS security_version",
    "sk_company_id",
    "company_id",
    "company_version",
)


def parse_valid_companies(lines: DataFrame) -> DataFrame:
    """Parse the company records that have a company ID and a posting timestamp."""
    return parse_company_records(lines.filter(IS_VALID_RECORD))


def build_company_versions(lines: DataFrame) -> DataFrame:
    """Build one version per valid company record, in file order. Invalid ratings become null."""
    changes = with_columns(
        parse_valid_companies(lines),
        effective_date=date_of("posted_at"),
        is_low_grade=is_low_grade("sp_rating"),
        sp_rating=f"if({is_valid_rating('sp_rating')}, sp_rating, NULL)",
    )
    history = build_history(changes, "company_id", _FILE_ORDER_COLUMNS)
    return with_surrogate_keys(history, "sk_company_id", ["company_id", "version"])


def build_company_lookup(lines: DataFrame) -> DataFrame:
    """Build the company versions with only the columns that other tables look up."""
    lookup_columns = (
        "sk_company_id",
        "company_id",
        "version",
        "name",
        "industry_code",
        "effective_date",
        "superseded_on",
    )
    return project(build_company_versions(lines), *lookup_columns)


def build_companies(
    lines: DataFrame, statuses: DataFrame, industries: DataFrame
) -> DataFrame:
    """Build the company dimension by adding status and industry names to the company versions."""
    companies = decode(
        build_company_versions(lines), "status_code", statuses, status="name"
    )
    return decode(companies, "industry_code", industries, industry="name")


def parse_security_changes(lines: DataFrame) -> DataFrame:
    """Parse the valid security records, using the posting date as the effective date."""
    return with_columns(
        parse_security_records(lines.filter(IS_VALID_RECORD)),
        effective_date=date_of("posted_at"),
    )


def build_security_history(lines: DataFrame) -> DataFrame:
    """Build one version per valid security record, in file order."""
    return build_history(parse_security_changes(lines), "symbol", _FILE_ORDER_COLUMNS)


def build_security_versions(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the security history and join each version to the company version as of its posting date.

    Later changes to the company do not create a new security version.
    """
    history = join_company(build_security_history(lines), companies, "effective_date")
    return with_surrogate_keys(history, "sk_security_id", ["symbol", "version"])


def build_securities(
    lines: DataFrame, companies: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Build the security dimension by adding status names to the security versions."""
    return decode(
        build_security_versions(lines, companies),
        "status_code",
        statuses,
        status="name",
    )


def build_financials(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each filing, including restatements, to the company version as of its posting date."""
    filings = with_columns(
        parse_financial_records(lines.filter(IS_VALID_RECORD)),
        posted_on=date_of("posted_at"),
    )
    return join_company(filings, companies, "posted_on")


def get_invalid_records(lines: DataFrame) -> DataFrame:
    """Return the company, security and financial lines that fail validation."""
    return project(
        lines.filter(f"NOT {IS_VALID_RECORD}"), "file_name", "line_no", record="line"
    )


def join_company(records: DataFrame, companies: DataFrame, date_col: str) -> DataFrame:
    """Resolve ``company_ref``, an ID or a name, to the company version in effect on ``date_col``.

    A name must match the company's name on that date; if several companies match, the lowest ID is used.
    IDs and names are normalized to one string join key, so a single equi-join handles both. Each
    distinct key and date is resolved once, and companies with the same name and validity period are
    deduplicated first, so a name shared by many companies and records does not cause join fan-out.
    """
    name_key_expr = f"if(name = '' OR {is_all_digits('name')}, NULL, name)"
    keyed_periods = get_validity_periods(
        companies,
        _company="struct(company_id, version AS company_version, sk_company_id)",
        _handle=f"explode(array(CAST(company_id AS string), {name_key_expr}))",
    )
    periods = aggregate(
        keyed_periods,
        ["_handle", "valid_from", "valid_until"],
        _company="min(_company)",
    )

    keyed_records = with_columns(
        records,
        _handle=f"coalesce(CAST({to_id('company_ref')} AS string), company_ref)",
    )
    lookup_keys = project(keyed_records, "_handle", date_col).distinct()
    matches = get_min_effective_value(
        lookup_keys, periods, "_handle", date_col, "_company"
    )
    return project(
        keyed_records.join(
            materialize_if_large(matches), ["_handle", date_col], "left"
        ),
        *records.columns,
        "_company.*",
    )
