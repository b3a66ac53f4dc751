"""Expressions that parse strings into typed values. Malformed input becomes null."""

from __future__ import annotations


def empty_to_null(text: str) -> str:
    return f"nullif({text}, '')"


def is_all_digits(text: str) -> str:
    """Check whether the text is non-empty and contains only the digits 0-9."""
    return rf"({text} RLIKE r'\A[0-9]+\z')"


def to_number(text: str, kind: str) -> str:
    return f"try_cast({empty_to_null(text)} AS {kind})"


def to_id(text: str) -> str:
    """Parse a digits-only ID, allowing leading zeros."""
    return f"CASE WHEN {is_all_digits(text)} THEN try_cast({text} AS bigint) END"


def to_flag(text: str) -> str:
    """Parse a boolean from ``true``/``false`` (case-insensitive) or ``1``/``0``."""
    return (
        rf"CASE WHEN {text} RLIKE r'(?i)\A(true|1)\z' THEN true "
        rf"WHEN {text} RLIKE r'(?i)\A(false|0)\z' THEN false END"
    )


def to_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format."""
    return rf"CASE WHEN {text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z' THEN try_cast({text} AS date) END"


def to_compact_date(text: str) -> str:
    """Parse a date in strict yyyyMMdd format."""
    return _parse_via_iso_format(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3", "date")


def to_compact_timestamp(text: str) -> str:
    """Parse a ``timestamp_ntz`` in strict yyyyMMdd-HHmmss format."""
    pattern = r"(\d{4})(\d\d)(\d\d)-(\d\d)(\d\d)([0-5]\d)"
    return _parse_via_iso_format(text, pattern, "$1-$2-$3 $4:$5:$6", "timestamp_ntz")


def to_type(text: str, kind: str) -> str:
    """Parse a field of a delimited line as the Spark type ``kind``; an empty field becomes null."""
    parsers = {"string": empty_to_null, "boolean": to_flag, "date": to_date}
    return parsers[kind](text) if kind in parsers else to_number(text, kind)


def _parse_via_iso_format(text: str, pattern: str, replacement: str, kind: str) -> str:
    anchored_pattern = rf"r'\A(?!0000){pattern}\z'"
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast(regexp_replace({text}, {anchored_pattern}, '{replacement}') AS {kind}) END"
