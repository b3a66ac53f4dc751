"""Running aggregates (prefix scans) that stay parallel under key skew.

A plain window sorts all rows for a key in one task. ``with_running_aggregates`` does that only for keys
that fit. Hot keys are range-partitioned; each partition is scanned independently and summarised in one row,
then its values are combined with the summaries of the preceding partitions. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
)
from tallyhouse.operators.sizing import is_small, materialize_if_large
from tallyhouse.storage.scratch import ROW_POSITION_HASH, materialize

# Keys with at most this many rows are never worth splitting.
HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLE_ROWS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that applies ``fold`` (sum, min or last) to ``value`` within a key, ignoring nulls."""

    fold: str
    value: str
    include_own: bool = True
    from_end: bool = False

    def over(self, key: Sequence[str], order_by: Sequence[str]) -> str:
        """Build the window expression. The frame is expanding, so Spark needs constant time per row."""
        agg_expr = (
            f"last({self.value}, true)"
            if self.fold == "last"
            else f"{self.fold}({self.value})"
        )
        order_clause = ", ".join(
            f"{column} DESC" if self.from_end else column for column in order_by
        )
        frame_end = "CURRENT ROW" if self.include_own else "1 PRECEDING"
        return (
            f"{agg_expr} OVER (PARTITION BY {', '.join(key)} ORDER BY {order_clause} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )

    def summary(self, order_by: Sequence[str]) -> str:
        """Build the partial aggregate that a range partition carries over to subsequent partitions."""
        if self.fold != "last":
            return f"{self.fold}({self.value})"
        agg_func = "min_by" if self.from_end else "max_by"
        return f"{agg_func}({self.value}, {struct_expr(order_by)}) FILTER (WHERE {self.value} IS NOT NULL)"

    def combined(self, local_value: str, carry_in: str) -> str:
        """Build the expression that merges a partition-local value with the carry-in from preceding partitions."""
        return {
            "sum": f"coalesce({local_value} + {carry_in}, {local_value}, {carry_in})",
            "min": f"least({local_value}, {carry_in})",
            "last": f"coalesce({local_value}, {carry_in})",
        }[self.fold]


def position() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return RunningAggregate("sum", "1")


def sum_preceding(value: str) -> RunningAggregate:
    """Return the sum of the preceding rows, or null for the first row."""
    return RunningAggregate("sum", value, include_own=False)


def forward_fill(value: str) -> RunningAggregate:
    """Fill nulls with the nearest preceding non-null value."""
    return RunningAggregate("last", value)


def backward_fill(value: str) -> RunningAggregate:
    """Fill nulls with the nearest following non-null value."""
    return RunningAggregate("last", value, from_end=True)


def previous(value: str) -> RunningAggregate:
    """Return the nearest preceding non-null value."""
    return RunningAggregate("last", value, include_own=False)


def next_non_null(value: str) -> RunningAggregate:
    """Return the nearest following non-null value."""
    return RunningAggregate("last", value, include_own=False, from_end=True)


def running_min(value: str) -> RunningAggregate:
    """Return the minimum of the current and preceding rows."""
    return RunningAggregate("min", value)


def min_following(value: str) -> RunningAggregate:
    """Return the minimum of the following rows, or null for the last row."""
    return RunningAggregate("min", value, include_own=False, from_end=True)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add or replace columns with running aggregates per ``key``, in ascending ``order_by`` order.

    An empty key aggregates over the whole table. Large inputs need an extra pass over the key columns
    to detect hot keys, so wrap inputs that are expensive to recompute in ``materialize_if_large``.
    """
    if not key:
        return _scan_with_range_partitions(
            project(df, "*", _whole="0"), ["_whole"], order_by, aggregates
        ).drop("_whole")
    hot_keys = None if is_small(df) else _find_hot_keys(df, key)
    if hot_keys is None:
        return _scan_with_window(df, key, order_by, aggregates)

    # Use the row's position in the materialized data as a tiebreaker, so even duplicates can be split across partitions.
    df = project(materialize(df), "*", _copy=ROW_POSITION_HASH)
    hot_keys = hot_keys.hint("broadcast")
    is_hot = F.expr(f"{struct_expr(key)} = _hot_key")
    regular_result = _scan_with_window(
        df.join(hot_keys, is_hot, "left_anti"), key, order_by, aggregates
    )
    hot_result = _scan_with_range_partitions(
        df.join(hot_keys, is_hot, "left_semi"), key, [*order_by, "_copy"], aggregates
    )
    return regular_result.unionByName(hot_result).drop("_copy")


def with_rank(
    df: DataFrame, rank_col: str, key: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's rank within its key by descending ``value_col``; ties share a rank.

    Only distinct values are sorted, so a very frequent value does not skew the sort.
    """
    join_key = struct_expr([*key, value_col])
    value_counts = project(
        aggregate(df, [*key, value_col], _tied="count(*)"),
        *key,
        "_tied",
        _tie=join_key,
        _descending=f"-{value_col}",
    )
    preceding_counts = with_running_aggregates(
        materialize_if_large(value_counts),
        key,
        ["_descending"],
        _ahead=sum_preceding("_tied"),
    )
    ranks = project(preceding_counts, "_tie", **{rank_col: "coalesce(_ahead, 0) + 1"})
    return df.join(ranks, F.expr(f"{join_key} = _tie")).drop("_tie")


def has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task."""
    return not is_small(df) and _find_hot_keys(df, key) is not None


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    There cannot be more hot keys than partitions. Counts are estimated from a sample; a misclassified
    key only takes the other code path and gets the same result.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    counts = aggregate(
        df.selectExpr(*key).sample(fraction, seed=0), key, _rows="count(*)"
    )
    max_count, total_count = project(
        counts, largest="coalesce(max(_rows), 0)", total="coalesce(sum(_rows), 0)"
    ).first()
    threshold = max(min_rows * fraction, total_count / _get_shuffle_partitions(df))
    return (
        materialize(
            project(counts.filter(f"_rows > {threshold}"), _hot_key=struct_expr(key))
        )
        if max_count > threshold
        else None
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _scan_with_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return with_columns(
        df, **{name: agg.over(key, order_by) for name, agg in aggregates.items()}
    )


def _scan_with_range_partitions(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    num_partitions = (
        df.sparkSession.sparkContext.defaultParallelism
        if is_small(df)
        else _get_shuffle_partitions(df)
    )
    partitioned = materialize(
        project(
            df.repartitionByRange(num_partitions, *key, *order_by),
            "*",
            _slice="spark_partition_id()",
        )
    )
    local_results = _scan_with_window(
        partitioned, [*key, "_slice"], order_by, aggregates
    )

    summaries = aggregate(
        partitioned,
        [*key, "_slice"],
        **{name: agg.summary(order_by) for name, agg in aggregates.items()},
    )
    carry_ins = project(
        summaries,
        _into=struct_expr([*key, "_slice"]),
        **{
            f"_carried_{name}": replace(agg, value=name, include_own=False).over(
                key, ["_slice"]
            )
            for name, agg in aggregates.items()
        },
    )
    # Safe to broadcast: one summary per partition, plus one for each hot key boundary within a partition.
    dtypes = dict(local_results.dtypes)
    merged = with_columns(
        local_results.join(
            carry_ins.hint("broadcast"),
            F.expr(f"{struct_expr([*key, '_slice'])} = _into"),
        ),
        **{
            name: f"CAST({agg.combined(name, f'_carried_{name}')} AS {dtypes[name]})"
            for name, agg in aggregates.items()
        },
    )
    return merged.drop("_slice", *carry_ins.columns)
