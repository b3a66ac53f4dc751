"""Build the watches table: one row per placed watch, closed by the first subsequent cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.joins import asof_join
from tallyhouse.operators.relational import with_columns, project, union_all
from tallyhouse.operators.versions import join_current_version, join_version_as_of
from tallyhouse.warehouse.static import with_date_keys

WATCH_KEY = ["customer_id", "symbol"]
_CUSTOMER_REF_COLUMNS = ("sk_customer_id", "version AS customer_version")
_SECURITY_REF_COLUMNS = ("sk_security_id", "version AS security_version")


def build_watches(
    events: DataFrame, customers: DataFrame, securities: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the first batch's watches, joined to the dimension versions in effect on the placement date."""
    watches = _join_cancellations(_select_events(events, "ACTV"), events)
    watches = join_version_as_of(
        watches, customers, "customer_id", date_of("placed_at"), *_CUSTOMER_REF_COLUMNS
    )
    watches = join_version_as_of(
        watches, securities, "symbol", date_of("placed_at"), *_SECURITY_REF_COLUMNS
    )
    return _with_watch_date_keys(watches, dates)


def upsert_watches(
    existing_watches: DataFrame,
    events: DataFrame,
    customers: DataFrame,
    securities: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return the rows to upsert for an incremental batch: new watches and existing watches that it closes.

    New watches are joined to the current dimension versions. A cancellation is only applied while
    processing its own batch; it is not retained for a watch that arrives in a later one.
    """
    new_watches = join_current_version(
        _select_events(events, "ACTV"), customers, "customer_id", *_CUSTOMER_REF_COLUMNS
    )
    new_watches = join_current_version(
        new_watches, securities, "symbol", *_SECURITY_REF_COLUMNS
    )
    cancel_candidates = existing_watches.filter("removed_at IS NULL").join(
        _select_events(events, "CNCL"), WATCH_KEY, "left_semi"
    )
    open_watches = union_all(
        [
            with_columns(new_watches, is_new="true"),
            project(cancel_candidates, *new_watches.columns, is_new="false"),
        ]
    )
    return _with_watch_date_keys(
        _join_cancellations(open_watches, events).filter(
            "is_new OR removed_at IS NOT NULL"
        ),
        dates,
    )


def openings_and_closings(watches: DataFrame) -> DataFrame:
    """Return a batch's rows that change the set of open watches, excluding those placed and closed in that batch."""
    return watches.filter("NOT removed_batch_no <=> batch_no")


def get_cancelled_watch_keys(events: DataFrame) -> DataFrame:
    """Return the (customer_id, symbol) keys of the cancellation events, which may close existing watches."""
    return _select_events(events, "CNCL").select(*WATCH_KEY)


def _select_events(events: DataFrame, action: str) -> DataFrame:
    filtered_events = events.filter(f"w_action = '{action}'")
    return project(
        filtered_events,
        "batch_no",
        "seq_no",
        customer_id="w_c_id",
        symbol="w_s_symb",
        placed_at="w_dts",
    )


def _join_cancellations(watches: DataFrame, events: DataFrame) -> DataFrame:
    removal_columns = {
        "removed_at": "placed_at",
        "removed_batch_no": "batch_no",
        "removed_seq_no": "seq_no",
    }
    cancellations = with_columns(
        _select_events(events, "CNCL"), **removal_columns
    ).drop("batch_no")
    return asof_join(
        watches,
        cancellations,
        WATCH_KEY,
        ["placed_at", "seq_no"],
        forward=True,
        allow_equal=False,
    )


def _with_watch_date_keys(watches: DataFrame, dates: DataFrame) -> DataFrame:
    return with_date_keys(
        watches,
        dates,
        placed_date_key=date_of("placed_at"),
        removed_date_key=date_of("removed_at"),
    )
