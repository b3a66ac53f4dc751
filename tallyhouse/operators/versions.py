"""Build, extend and query Type 2 slowly changing dimension (SCD2) histories.

A history has one row per change, with these columns:

``version``
    Starts at 1 for each key and follows source order, which may differ from chronological order.
``effective_date``, ``end_date``, ``is_current``
    A version ends when the next one starts; the last is current and ends on 9999-12-31.
``superseded_on``
    The earliest effective date of any higher version, or null for the last. It equals ``end_date``
    unless a later change was backdated. The version in effect on a date is the highest one effective
    by then, which is the only one with ``effective_date <= date < superseded_on``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import period_join
from tallyhouse.operators.relational import with_columns, project
from tallyhouse.operators.scan import (
    RunningAggregate,
    next_non_null,
    min_following,
    position,
    with_running_aggregates,
)

OPEN_END_DATE = "DATE'9999-12-31'"
_LONG_HISTORY_THRESHOLD = 32


def build_history(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Build SCD2 versions from change records that have an ``effective_date``.

    ``aggregates`` fills columns from the key's other changes in the same pass. For partial
    updates, apply ``email=forward_fill("email")`` to the raw strings before converting '' to null, so that
    a missing field keeps its previous value while an empty one clears it.
    """
    versioned = with_running_aggregates(
        changes,
        [key],
        order_by,
        version=position(),
        end_date=next_non_null("effective_date"),
        superseded_on=min_following("effective_date"),
        **aggregates,
    )
    return with_columns(
        versioned,
        version="CAST(version AS int)",
        is_current="superseded_on IS NULL",
        end_date=f"coalesce(end_date, {OPEN_END_DATE})",
    )


def extend_history(
    existing: DataFrame, changes: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the new versions from ``changes``, numbered after each key's latest existing version."""
    new_versions = join_current_version(
        build_history(changes, key, order_by), existing, key, _last="version"
    )
    return with_columns(new_versions, version="version + coalesce(_last, 0)").drop(
        "_last"
    )


def close_versions(
    existing: DataFrame, changes: DataFrame, key: str, date_expr: str
) -> DataFrame:
    """Return the existing versions expired or superseded by ``changes`` effective on ``date_expr``, with updated dates."""
    open_versions = existing.filter(f"is_current OR superseded_on > {date_expr}")
    return with_columns(
        open_versions.join(project(changes, key).distinct(), key, "left_semi"),
        end_date=f"if(is_current, {date_expr}, end_date)",
        superseded_on=date_expr,
        is_current="false",
    )


def get_validity_periods(
    history: DataFrame, /, *kept: str, **derived: str
) -> DataFrame:
    """Return the versions that were ever in effect, with their ``valid_from`` and ``valid_until`` dates."""
    effective_versions = history.filter(
        "superseded_on IS NULL OR effective_date < superseded_on"
    )
    return project(
        effective_versions,
        *kept,
        valid_from="effective_date",
        valid_until="superseded_on",
        **derived,
    )


def find_long_histories(history: DataFrame) -> DataFrame:
    """Return one row for each key with too many versions for a lookup to scan linearly."""
    return history.filter(f"version = {_LONG_HISTORY_THRESHOLD}")


def get_versions_as_of(history: DataFrame, date_expr: str) -> DataFrame:
    """Return each key's version as of the date given by the SQL expression ``date_expr``."""
    return history.filter(
        f"effective_date <= {date_expr} AND (superseded_on IS NULL OR {date_expr} < superseded_on)"
    )


def join_version_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    /,
    *kept: str,
    **derived: str,
) -> DataFrame:
    """Add columns from the version in effect on each row's ``date_col``, or nulls if there is none."""
    return period_join(
        df,
        get_validity_periods(history, key, *kept, **derived),
        key,
        date_col,
        find_long_histories(history),
    )


def join_current_version(
    df: DataFrame, history: DataFrame, key: str, /, *kept: str, **derived: str
) -> DataFrame:
    """Add columns from the key's current version, or nulls if there is none."""
    return df.join(
        project(history.filter("is_current"), key, *kept, **derived), key, "left"
    )
