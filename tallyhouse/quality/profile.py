"""Single-pass data profiling of incoming feeds, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import aggregate, project

# 2^14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
SKETCH_BITS = 14
# With this many counters, the frequency estimation error is below 0.05% of the row count.
_MAX_TRACKED_VALUES = 10_000


def profile_columns(feed: str, records: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per batch and column."""
    columns = [column for column in records.columns if column != "batch_no"]
    metrics = {"row_count": "count(*)"}
    for column in columns:
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        )
        metrics |= {
            f"{column}_nulls": f"count_if({column} IS NULL)",
            f"{column}_values": f"hll_sketch_estimate({sketch})",
        }
    stack_args = ", ".join(
        f"'{column}', row_count, {column}_nulls, {column}_values" for column in columns
    )
    return aggregate(records, ["batch_no"], **metrics).selectExpr(
        f"'{feed}' AS feed",
        "batch_no",
        f"stack({len(columns)}, {stack_args}) AS (column_name, row_count, null_count, distinct_values)",
    )


def find_frequent_values(
    feed: str, records: DataFrame, column: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find the values that occur in at least ``min_fraction`` of the rows, with their estimated row counts.

    The applied threshold is 25% below ``min_fraction``, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_fraction
    top_k = project(
        records,
        top=f"approx_top_k({column}, {int(1 / threshold) + 1}, {_MAX_TRACKED_VALUES})",
        table_rows="count(*)",
    )
    frequent_values = top_k.selectExpr("inline(top)", "table_rows").filter(
        f"item IS NOT NULL AND count >= {threshold} * table_rows"
    )
    return frequent_values.selectExpr(
        f"'{feed}.{column}' AS source_column",
        "CAST(item AS string) AS key_text",
        "count AS estimated_rows",
        "table_rows",
    )
