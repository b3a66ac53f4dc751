"""Prospect table: marketing list records that are tagged, matched to customers and upserted with each new list."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.people import marketing_nameplate, match_key, normalize_gender
from tallyhouse.operators.changes import classify_against_previous, classify_changes
from tallyhouse.operators.relational import with_columns, project, struct_expr
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.sources.feeds import DELIMITED_FEEDS

# Columns used for change detection. A different spelling of the first name or middle initial is not a change.
COMPARED_COLUMNS = tuple(
    column
    for column in DELIMITED_FEEDS["prospects"].columns
    if column not in ("agency_id", "first_name", "middle_initial")
)


def tag_prospects(records: DataFrame) -> DataFrame:
    """Normalize ``gender`` and add ``match_key`` and ``marketing_nameplate`` to each record."""
    return with_columns(
        records,
        gender=normalize_gender("gender"),
        match_key=match_key(),
        marketing_nameplate=marketing_nameplate(),
    )


def deduplicate_prospects(records: DataFrame) -> DataFrame:
    """Return one tagged row per prospect and batch."""
    return tag_prospects(records.dropDuplicates(["agency_id", "batch_no"]))


def flag_customers(prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_customer``, which is true if any active customer version, current or not, has the same match key."""
    active_keys = project(
        customers.filter("status = 'ACTIVE'"), match_key=match_key(), is_customer="true"
    ).distinct()
    return with_columns(
        prospects.join(materialize_if_large(active_keys), "match_key", "left"),
        is_customer="is_customer IS NOT NULL",
    )


def get_initial_prospects(records: DataFrame) -> DataFrame:
    """Return the prospects in the initial batch, all classified as new."""
    return with_columns(deduplicate_prospects(records), change_class="'new'")


def get_changed_prospects(
    stored_prospects: DataFrame,
    records: DataFrame,
    compared_columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return the new and changed prospects in an incremental batch. Missing or unchanged prospects keep their stored rows."""
    classified = classify_changes(
        deduplicate_prospects(records), stored_prospects, "agency_id", compared_columns
    )
    return classified.filter("change_class <> 'unchanged'")


def build_prospects(
    prospects: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    batch_date: datetime.date,
) -> DataFrame:
    """Build table rows for new and changed prospects, adding the customer flag and the date keys of ``batch_date``."""
    date_key = project(
        dates.filter(f"date_value = DATE'{batch_date}'"), "sk_date_id"
    ).scalar()
    return flag_customers(prospects, customers).withColumns(
        {"record_date_key": date_key, "update_date_key": date_key}
    )


def classify_prospect_changes(
    records: DataFrame, compared_columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Classify changes across batches by comparing each row with the same prospect's most recent earlier row."""
    previous_row_expr = f"lag({struct_expr(compared_columns)}) OVER (PARTITION BY agency_id ORDER BY batch_no)"
    return classify_against_previous(
        with_columns(deduplicate_prospects(records), _before=previous_row_expr),
        "_before",
        compared_columns,
    )
