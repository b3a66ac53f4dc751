"""Builders for message log rows: batch markers, row counts and alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import project, union_all


def build_batch_marker(spark: SparkSession, text: str) -> DataFrame:
    """Build the row that marks a batch's ``start`` or ``end``."""
    return _build_messages(
        spark.sql(f"SELECT '{text}' AS message_text, NULL AS message_data"),
        "PCR",
        "NULL",
    )


def build_row_count_messages(
    source: str, dfs_by_message: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one status row per message text, containing the row count of its DataFrame."""
    counts = union_all(
        project(df, message_text=f"'{text}'", message_data="CAST(count(*) AS string)")
        for text, df in dfs_by_message.items()
    )
    return _build_messages(counts, "Status", f"'{source}'")


def build_alert_messages(source: str, alerts: DataFrame) -> DataFrame:
    """Convert alerts to message log rows."""
    return _build_messages(alerts, "Alert", f"'{source}'")


def _build_messages(df: DataFrame, kind: str, source_expr: str) -> DataFrame:
    return project(
        df,
        "message_text",
        "message_data",
        message_type=f"'{kind}'",
        message_source=source_expr,
        message_time="current_timestamp()",
    )
