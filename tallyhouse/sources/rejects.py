"""Extract person identifiers from rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.people import MATCH_COLUMNS
from tallyhouse.layout import to_ddl
from tallyhouse.operators.relational import with_columns, project
from tallyhouse.sources.extracts import ACTION_LOG_FILE
from tallyhouse.sources.feeds import DELIMITED_FEEDS, DelimitedFeed

_ACTION_CUSTOMER_ID_EXPR = (
    r"regexp_extract(record, r'\sC_ID\s*=\s*([\x22\x27])([^\x22\x27]*)\1', 2)"
)


def with_person_identifiers(rejects_df: DataFrame) -> DataFrame:
    """Add identifier columns, parsed best-effort from the raw ``record`` according to its ``file_name``.

    Customer actions and change records provide ``customer_id``. Prospect records provide ``agency_id``
    and the ``MATCH_COLUMNS``. Values are read from their expected positions and are null if unavailable.
    """
    change_expr = _fields(DELIMITED_FEEDS["customer_changes"].as_change_feed())
    raw_id_expr = f"if(file_name = '{ACTION_LOG_FILE}', {_ACTION_CUSTOMER_ID_EXPR}, ({change_expr}).c_id)"
    return project(
        with_columns(rejects_df, _listed=_fields(DELIMITED_FEEDS["prospects"])),
        *rejects_df.columns,
        *(f"_listed.{column}" for column in ("agency_id", *MATCH_COLUMNS)),
        customer_id=f"try_cast({raw_id_expr} AS bigint)",
    )


def _fields(feed: DelimitedFeed) -> str:
    """Build an expression that parses a record of ``feed`` into a struct of strings, tolerating any field count."""
    options = f"""map('sep', '{feed.separator}', 'escape', '"')"""
    schema_ddl = to_ddl(dict.fromkeys(feed.columns, "string"))
    return f"if(file_name = '{feed.file_name}', from_csv(record, '{schema_ddl}', {options}), NULL)"
