"""Deterministic surrogate keys, generated in parallel and independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import aggregate, with_columns
from tallyhouse.operators.scan import position, with_running_aggregates

_NUM_HASH_BUCKETS = 16_384


def with_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign each row a unique, non-negative key using a single shuffle. Keys may have gaps.

    ``natural_key`` must uniquely identify each row. Its hash distributes rows evenly across buckets, and
    bucket ``n`` assigns the keys ``n``, ``n + num_buckets``, ``n + 2 * num_buckets`` and so on.
    """
    columns = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({columns}), {_NUM_HASH_BUCKETS})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {columns}) - 1L"
    return with_columns(
        df, **{key_col: f"({row_index}) * {_NUM_HASH_BUCKETS} + {bucket}"}
    )


def with_sequential_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive keys from 0 in ``order_by`` order, without a single-partition sort."""
    return with_columns(
        with_running_aggregates(df, [], order_by, **{key_col: position()}),
        **{key_col: f"{key_col} - 1"},
    )


def offset_surrogate_keys(
    df: DataFrame, key_col: str, existing: DataFrame
) -> DataFrame:
    """Offset zero-based keys so they start immediately after the maximum key in ``existing``."""
    next_key = aggregate(
        existing, [], first_free=f"coalesce(max({key_col}) + 1, 0)"
    ).scalar()
    return df.withColumn(key_col, F.expr(key_col) + next_key)
