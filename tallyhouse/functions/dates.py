"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400


def date_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def second_of_day(timestamp: str) -> str:
    return (
        f"(hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp}))"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the exact elapsed seconds, including the fractional part."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def epoch_seconds(timestamp: str) -> str:
    """Return the seconds since the Unix epoch, rounded down."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    return f"CAST(floor({seconds_between(epoch, timestamp)}) AS bigint)"


def quarter_number(year: str, quarter: str) -> str:
    """Return a sequential quarter index, so that consecutive quarters differ by one."""
    return f"({year} * 4 + {quarter} - 1)"


def quarter_number_of(date: str) -> str:
    return quarter_number(f"year({date})", f"quarter({date})")
