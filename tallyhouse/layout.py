"""Helpers for parsing and formatting DDL schema strings without a Spark session."""

from __future__ import annotations

import re
from collections.abc import Mapping

Layout = Mapping[str, str]


def parse_layout(ddl: str) -> dict[str, str]:
    """Turn ``"id bigint, price decimal(8,2)"`` into an ordered mapping of name to type."""
    return dict(column.split() for column in re.split(r",\s+", ddl.strip()))


def to_ddl(layout: Layout) -> str:
    """Format a layout as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in layout.items())
