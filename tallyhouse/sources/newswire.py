"""Parsers for the FINWIRE feed, whose files mix fixed-width company, security and financial records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.parsing import (
    is_all_digits,
    to_compact_date,
    to_compact_timestamp,
    to_id,
    to_number,
)
from tallyhouse.operators.relational import with_columns, project

# Matches the quarterly FINWIRE files, but not the audit files in the same directory, which have longer names.
NEWS_FILE_PATTERN = "FINWIRE[0-9][0-9][0-9][0-9]Q[1-4]"

# Every line starts with a 15-character posting timestamp and a 3-character record type.
POSTED_AT = to_compact_timestamp("left(line, 15)")
RECORD_TYPE = "substring(line, 16, 3)"
_FIRST_FIELD_POSITION = 19

# The remaining fields of each record type, as (name, width in characters, data type).
COMPANY_FIELDS = (
    ("name", 60, "string"),
    ("company_id", 10, "id"),
    ("status_code", 4, "string"),
    ("industry_code", 2, "string"),
    ("sp_rating", 4, "string"),
    ("founding_date", 8, "date"),
    ("address_line1", 80, "string"),
    ("address_line2", 80, "string"),
    ("postal_code", 12, "string"),
    ("city", 25, "string"),
    ("state_prov", 20, "string"),
    ("country", 24, "string"),
    ("ceo", 46, "string"),
    ("description", 150, "string"),
)
SECURITY_FIELDS = (
    ("symbol", 15, "string"),
    ("issue", 6, "string"),
    ("status_code", 4, "string"),
    ("name", 70, "string"),
    ("exchange_id", 6, "string"),
    ("shares_outstanding", 13, "bigint"),
    ("first_trade", 8, "date"),
    ("first_trade_on_exchange", 8, "date"),
    ("dividend", 12, "decimal(10,2)"),
    ("company_ref", 60, "string"),
)
FINANCIAL_FIELDS = (
    ("fi_year", 4, "int"),
    ("fi_quarter", 1, "int"),
    ("quarter_start", 8, "date"),
    ("posting_date", 8, "date"),
    ("revenue", 17, "decimal(15,2)"),
    ("earnings", 17, "decimal(15,2)"),
    ("basic_eps", 12, "decimal(10,2)"),
    ("diluted_eps", 12, "decimal(10,2)"),
    ("margin", 12, "decimal(10,2)"),
    ("inventory", 17, "decimal(15,2)"),
    ("assets", 17, "decimal(15,2)"),
    ("liabilities", 17, "decimal(15,2)"),
    ("basic_shares", 13, "bigint"),
    ("diluted_shares", 13, "bigint"),
    ("company_ref", 60, "string"),
)
_RECORD_FIELDS = {
    "CMP": COMPANY_FIELDS,
    "SEC": SECURITY_FIELDS,
    "FIN": FINANCIAL_FIELDS,
}
_FIELD_PARSERS = {"string": str, "id": to_id, "date": to_compact_date}


def build_field_exprs(record_type: str) -> dict[str, str]:
    """Map each field of a record type to the SQL expression that extracts it from ``line``.

    Strings are trimmed, so blank ones become ''. Malformed dates and numbers become null.
    """
    exprs, position = {}, _FIRST_FIELD_POSITION
    for name, width, dtype in _RECORD_FIELDS[record_type]:
        raw_expr = f"trim(substring(line, {position}, {width}))"
        exprs[name] = (
            _FIELD_PARSERS[dtype](raw_expr)
            if dtype in _FIELD_PARSERS
            else to_number(raw_expr, dtype)
        )
        position += width
    return exprs


def parse_company_records(lines_df: DataFrame) -> DataFrame:
    """Parse each CMP line into a row."""
    return _parse_fixed_width_records(lines_df, "CMP")


def parse_security_records(lines_df: DataFrame) -> DataFrame:
    """Parse each SEC line into a row, with ``ref_is_id`` true if ``company_ref`` is an ID rather than a name."""
    return with_columns(
        _parse_fixed_width_records(lines_df, "SEC"),
        ref_is_id=is_all_digits("company_ref"),
    )


def parse_financial_records(lines_df: DataFrame) -> DataFrame:
    """Parse each FIN line into a row."""
    return _parse_fixed_width_records(lines_df, "FIN")


def _parse_fixed_width_records(lines_df: DataFrame, record_type: str) -> DataFrame:
    records_df = lines_df.filter(f"{RECORD_TYPE} = '{record_type}'")
    return project(
        records_df,
        "line_no",
        "file_name",
        posted_at=POSTED_AT,
        **build_field_exprs(record_type),
    )
