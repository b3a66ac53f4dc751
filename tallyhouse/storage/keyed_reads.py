"""Key lookups on stored tables that avoid a full table scan.

Three filters are applied. Partition pruning selects the files, range predicates on the lookup key select
the Parquet pages within them, and a ``BloomFilter`` drops most remaining non-matching rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row

from tallyhouse.operators.relational import aggregate, project
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.operators.sizing import is_small
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.store import Snapshot, Transform

# Key statistics are collected per bucket (a few consecutive IDs or one string), or per partition above this limit.
_MAX_CELLS = 50_000
_IDS_PER_BUCKET = 16
_NO_PARTITION = -1

# The approximate bucket count has a relative error of about 5%.
_ESTIMATE_SAFETY_FACTOR = 1.25

# Up to _SEPARATE_INTERVALS key ranges are kept as is. More are merged into about _SHARED_INTERVALS,
# which keeps the predicate cheap to evaluate.
_SEPARATE_INTERVALS, _SHARED_INTERVALS = 256, 32


def read_among(
    snapshot: Snapshot, name: str, keys: DataFrame, *key_exprs: str
) -> DataFrame:
    """Read all rows of a table whose ``key_exprs`` (by default the columns of ``keys``) match a row in ``keys``.

    The result may include false positives.
    """
    return snapshot.read(
        name,
        build_pruning_filter(snapshot.tables()[name].arrangement, keys, *key_exprs),
    )


def build_pruning_filter(
    arrangement: StorageLayout, keys: DataFrame, *key_exprs: str
) -> Transform:
    """Build the filter for ``read_among``. Data skipping uses the partition source and lookup key, if in ``keys``."""
    predicate, key_count = scan_condition(arrangement, keys)
    bloom_filter = BloomFilter(keys, *key_exprs, count=key_count)
    return lambda df: bloom_filter(df.filter(predicate))


def scan_condition(arrangement: StorageLayout, keys: DataFrame) -> tuple[str, int]:
    """Return a bounded-size pushdown predicate that covers all ``keys``, and the number of keys."""
    dtypes = dict(keys.dtypes)
    key = next(
        (
            column
            for column in arrangement.order[:1]
            if dtypes.get(column) in ("int", "bigint", "string")
        ),
        "0",
    )
    bucket_expr = key if dtypes.get(key) == "string" else f"{key} DIV {_IDS_PER_BUCKET}"
    bucketed_df = project(
        keys,
        value=key,
        cell=bucket_expr,
        part=arrangement.value if arrangement.source in dtypes else "0",
    )
    buckets = _collect_key_buckets(bucketed_df)

    predicates = ["true" if buckets else "false"]
    if buckets and arrangement.source in dtypes:
        partitions = sorted(
            {
                _NO_PARTITION if bucket.part is None else bucket.part
                for bucket in buckets
            }
        )
        predicates.append(
            f"coalesce({arrangement.partition}, {_NO_PARTITION}) IN ({', '.join(map(str, partitions))})"
        )
    if buckets and key in dtypes:
        key_predicates = [
            f"{key} >= {_to_sql_literal(low)} AND {key} <= {_to_sql_literal(high)}"
            for low, high in _merge_into_intervals(buckets)
        ]
        key_predicates += (
            [f"{key} IS NULL"] if any(bucket.nulls for bucket in buckets) else []
        )
        predicates.append(f"({' OR '.join(key_predicates)})")
    return " AND ".join(predicates), sum(bucket.keys for bucket in buckets)


def _collect_key_buckets(bucketed_df: DataFrame) -> list[Row]:
    """Collect key statistics per bucket, or per partition if there are too many buckets.

    For large inputs, the bucket count is estimated first to avoid shuffling and collecting too many buckets.
    """
    agg_exprs = {
        "low": "min(value)",
        "high": "max(value)",
        "keys": "count(*)",
        "nulls": "count_if(value IS NULL)",
    }
    partition_stats_df, partition_stats = (
        aggregate(
            bucketed_df, ["part"], **agg_exprs, cells="approx_count_distinct(cell)"
        ),
        None,
    )
    if not is_small(bucketed_df):
        partition_stats = partition_stats_df.collect()
        if (
            sum(row.cells for row in partition_stats)
            > _ESTIMATE_SAFETY_FACTOR * _MAX_CELLS
        ):
            return partition_stats
    buckets = (
        aggregate(bucketed_df, ["part", "cell"], **agg_exprs)
        .limit(_MAX_CELLS + 1)
        .collect()
    )
    return (
        buckets
        if len(buckets) <= _MAX_CELLS
        else partition_stats or partition_stats_df.drop("cells").collect()
    )


def _merge_into_intervals(cells: Iterable[Row]) -> list[Sequence]:
    """Merge key buckets into a bounded number of intervals, splitting integer keys at the largest gaps."""
    intervals: list[list] = []
    for low, high in sorted(
        (bucket.low, bucket.high) for bucket in cells if bucket.low is not None
    ):
        if (
            intervals
            and (low if isinstance(low, str) else low - _IDS_PER_BUCKET)
            <= intervals[-1][1]
        ):
            intervals[-1][1] = max(intervals[-1][1], high)
        else:
            intervals.append([low, high])
    if len(intervals) <= _SEPARATE_INTERVALS:
        return intervals
    splits = range(1, len(intervals))
    if isinstance(intervals[0][0], str):
        splits = splits[:: len(splits) // _SHARED_INTERVALS]
    else:
        splits = sorted(
            sorted(splits, key=lambda i: intervals[i - 1][1] - intervals[i][0])[
                :_SHARED_INTERVALS
            ]
        )
    return [
        (intervals[start][0], intervals[stop - 1][1])
        for start, stop in pairwise([0, *splits, len(intervals)])
    ]


def _to_sql_literal(value: int | str) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
    )
