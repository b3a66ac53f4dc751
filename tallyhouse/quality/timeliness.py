"""Timeliness checks for late-arriving records and early-arriving facts."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all

# The event time column of each feed.
EVENT_TIME_COLUMNS = {
    "trades": "t_dts",
    "cash_transactions": "ct_dts",
    "daily_market": "dm_date",
    "watch_history": "w_dts",
}


def count_late_deliveries(
    feed_name: str, df: DataFrame, batch_dates: Mapping[int, datetime.date]
) -> DataFrame:
    """Count the late-arriving and future-dated records in each batch.

    A record is due in the first batch dated on or after its event date. Its lateness is the number of days
    between the due and actual batch dates, which tells consumers how far back results may be restated.
    """
    daily_counts = aggregate(
        project(df, "batch_no", day=date_of(EVENT_TIME_COLUMNS[feed_name])),
        ["batch_no", "day"],
        n="count(*)",
    )
    delivered_cases = " ".join(
        f"WHEN {batch_no} THEN DATE'{date}'" for batch_no, date in batch_dates.items()
    )
    due_cases = " ".join(
        f"WHEN day <= DATE'{date}' THEN DATE'{date}'"
        for date in sorted(batch_dates.values())
    )
    return aggregate(
        with_columns(
            daily_counts,
            feed=f"'{feed_name}'",
            delivered_on=f"CASE batch_no {delivered_cases} END",
            due_on=f"CASE {due_cases} END",
        ),
        ["feed", "batch_no"],
        row_count="sum(n)",
        late_rows="sum(if(due_on < delivered_on, n, 0))",
        future_rows="sum(if(day > delivered_on, n, 0))",
        oldest_late_date="min(day) FILTER (WHERE due_on < delivered_on)",
        most_days_late="greatest(max(datediff(delivered_on, due_on)), 0)",
    )


def find_early_arriving_facts(
    versions: DataFrame, key: str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count records dated before their dimension member's first version, per ``table.column`` source and member.

    Their point-in-time lookup fails even though the member exists, so unlike orphan keys they can be
    fixed by backdating that version. ``versions`` holds the ``key`` and ``effective_date`` of every version.
    """
    members = aggregate(
        versions.withColumnRenamed(key, "member"),
        ["member"],
        known_from="min(effective_date)",
    )
    references = []
    for source, df in sources.items():
        feed_name, column = source.split(".")
        references.append(
            project(
                df,
                source_column=f"'{source}'",
                member=column,
                day=date_of(EVENT_TIME_COLUMNS[feed_name]),
            )
        )
    daily_counts = aggregate(
        union_all(references), ["source_column", "member", "day"], n="count(*)"
    )
    early_counts = aggregate(
        daily_counts.join(members, "member").filter("day < known_from"),
        ["source_column", "member", "known_from"],
        row_count="sum(n)",
        earliest_date="min(day)",
    )
    return with_columns(early_counts, member="CAST(member AS string)")
