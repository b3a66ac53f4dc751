"""Skew-tolerant joins: code lookups, validity period joins, as-of joins and many-to-many joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
    union_all,
)
from tallyhouse.operators.scan import (
    forward_fill,
    backward_fill,
    with_running_aggregates,
)
from tallyhouse.operators.sizing import (
    broadcast_if_small,
    is_small,
    estimate_task_count,
)
from tallyhouse.storage.scratch import materialize

_BUCKET_DAYS = 8
_MAX_BUCKETS_PER_DIRECTION = 500
_PERIOD_COUNT_THRESHOLD = 32

# The offset puts day 0 well before year 1, and 2 ** _DAY_BITS days extend past year 9999.
_DAY_BITS = 22
_EPOCH_DAY_OFFSET = 1_000_000


def decode(
    df: DataFrame, code: str, code_table: DataFrame, /, **lookup_exprs: str
) -> DataFrame:
    """Add columns from a lookup table, e.g. ``decode(df, "status_code", statuses, status="name")``.

    ``code_table`` must be unique on its ``code`` column. Unmatched codes produce nulls.
    """
    lookup = project(broadcast_if_small(code_table), _code="code", **lookup_exprs)
    return df.join(lookup, F.expr(f"{code} = _code"), "left").drop("_code")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Inner join with salting for keys that have many rows on both sides, where a small input yields a huge output.

    Spark splits skewed joins by input size and would process such a key in one task. Here the key's
    ``left`` rows are salted into groups of about ``rows_per_salt``, and its ``right`` rows are replicated per salt.
    The task count scales with the output row count, so a downstream sort or aggregation fits in memory.
    """
    all_keys = union_all(
        [project(left, key, _row="1"), project(right, key, _other="1")]
    )
    agg_exprs = {
        "_parts": f"ceil(count(_row) / {rows_per_salt})",
        "_work": "count(_row) * count(_other) + count(*)",
    }
    key_stats = materialize(
        aggregate(all_keys.filter(f"{key} IS NOT NULL"), [key], **agg_exprs)
    )
    hot_key_count, estimated_rows = key_stats.selectExpr(
        "count_if(_parts > 1)", "coalesce(sum(_work), 0)"
    ).first()
    num_tasks = estimate_task_count(left.sparkSession, estimated_rows)
    if not hot_key_count:
        return left.repartition(num_tasks, key).join(
            right.repartition(num_tasks, key).hint("merge"), key
        )
    hot_keys = materialize(key_stats.filter("_parts > 1").drop("_work"))
    salted, replicated = (
        side.join(broadcast_if_small(hot_keys), key, "left") for side in (left, right)
    )
    salted = project(
        salted,
        *left.columns,
        _part=f"pmod(xxhash64({', '.join(left.columns)}), coalesce(_parts, 1))",
    )
    replicated = project(
        replicated,
        *right.columns,
        _part="explode(sequence(0L, coalesce(_parts, 1) - 1))",
    )
    num_tasks = max(
        num_tasks, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        salted.repartition(num_tasks, key, "_part")
        .join(replicated.hint("merge"), [key, "_part"])
        .drop("_part")
    )


def get_min_effective_value(
    queries: DataFrame, periods: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Return the minimum ``value_col`` over the periods, if any, covering each distinct key and date in ``queries``.

    Periods are defined as in ``period_join``, but may overlap. For keys with many periods, each period is
    decomposed into segment tree nodes, at most two per level. Each node stores its minimum value and each
    date looks up one node per level, which avoids a cross product of the key's periods and dates.
    """
    in_period = f"valid_from <= {date_col} AND coalesce({date_col} < valid_until, true)"
    if is_small(periods):
        return aggregate(
            queries.join(periods, key).filter(in_period),
            [key, date_col],
            **{value_col: f"min({value_col})"},
        )
    periods = materialize(periods)
    hot_keys = materialize(
        aggregate(periods, [key], _periods="count(*)").filter(
            f"_periods > {_PERIOD_COUNT_THRESHOLD}"
        )
    )
    hot_keys = broadcast_if_small(hot_keys)
    direct_matches = queries.join(periods.join(hot_keys, key, "left_anti"), key).filter(
        in_period
    )

    def explode_tree_levels(df: DataFrame) -> DataFrame:
        return project(
            df.join(hot_keys, key, "left_semi"),
            "*",
            _level=f"explode(sequence(0, {_DAY_BITS}))",
        )

    node_ranges = with_columns(
        explode_tree_levels(periods),
        _low=f"shiftright(unix_date(valid_from) + {_EPOCH_DAY_OFFSET} - 1, _level) + 1",
        _high=f"shiftright(coalesce(unix_date(valid_until) + {_EPOCH_DAY_OFFSET}, {1 << _DAY_BITS}), _level)",
    )
    boundary_nodes = "explode(array_compact(array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL))))"
    node_key = [key, "_level", "_node"]
    tree = aggregate(
        with_columns(node_ranges.filter("_low < _high"), _node=boundary_nodes),
        node_key,
        **{value_col: f"min({value_col})"},
    )
    query_nodes = with_columns(
        explode_tree_levels(queries),
        _node=f"shiftright(unix_date({date_col}) + {_EPOCH_DAY_OFFSET}, _level)",
    )
    return aggregate(
        union_all([direct_matches, query_nodes.join(tree, node_key)]),
        [key, date_col],
        **{value_col: f"min({value_col})"},
    )


def period_join(
    df: DataFrame, periods: DataFrame, key: str, date_col: str, hot_keys: DataFrame
) -> DataFrame:
    """Left join each row to the period for its ``key`` that contains ``date_col``.

    ``periods`` run from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); a null bound is
    open-ended. They must not overlap within a key. This is an equi-join with a range predicate, so Spark can
    split a skewed key across tasks, but each row is compared with every period for its key.
    The keys in ``hot_keys``, which have many periods, are therefore also joined on a date bucket.
    """
    join_condition = f"""{key} = _member AND {date_col} IS NOT NULL
                AND coalesce(valid_from <= {date_col}, true) AND coalesce({date_col} < valid_until, true)"""
    if not hot_keys.isEmpty():
        df, periods = _assign_date_buckets(df, periods, key, date_col, hot_keys)
        join_condition += " AND _own_block = _block"
    joined = df.join(
        periods.withColumnRenamed(key, "_member"), F.expr(join_condition), "left"
    )
    return joined.drop("_member", "valid_from", "valid_until", "_own_block", "_block")


def _assign_date_buckets(
    df: DataFrame, periods: DataFrame, key: str, date_col: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a date bucket, and replicate each period for every bucket it overlaps.

    Keys not in ``hot_keys`` use a single bucket. For hot keys, out-of-range dates are clamped to the first
    or last bucket, so an open-ended period or a mistyped year cannot cause unbounded replication.
    """

    def bucket_expr(date: str) -> str:
        return f"floor(unix_date({date}) / {_BUCKET_DAYS})"

    def clamped_bucket_expr(date: str, default: str = "NULL") -> str:
        return f"nvl2(_last, least(greatest(coalesce({bucket_expr(date)}, {default}), _first), _last), 0L)"

    bounds = project(
        periods.join(project(hot_keys, key), key, "left_semi"),
        key,
        bound=f"explode(array({bucket_expr('valid_from')}, {bucket_expr('valid_until')}))",
    )
    bucket_ranges = materialize(
        aggregate(
            bounds,
            [key],
            _first=f"greatest(min(bound), floor(median(bound)) - {_MAX_BUCKETS_PER_DIRECTION})",
            _last=f"least(max(bound), floor(median(bound)) + {_MAX_BUCKETS_PER_DIRECTION})",
        )
    )
    period_buckets = f"sequence({clamped_bucket_expr('valid_from', '_first')}, {clamped_bucket_expr('valid_until', '_last')})"
    return (
        project(
            df.join(bucket_ranges, key, "left"),
            *df.columns,
            _own_block=clamped_bucket_expr(date_col),
        ),
        project(
            periods.join(bucket_ranges, key, "left"),
            *periods.columns,
            _block=f"explode({period_buckets})",
        ),
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """Add the value columns of the nearest preceding event to each row, or the nearest following one if ``forward``.

    Both sides must have the ``key`` and ``order_by`` columns. They are unioned and ordered per key
    rather than joined, so the cost is linear in the row count even if a key is skewed on both sides.
    """
    value_cols = [
        column for column in events.columns if column not in (*key, *order_by)
    ]
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in (*key, *order_by)
    )
    events_first = allow_equal != forward
    merged = union_all(
        [
            project(df, "*", _side="0"),
            project(
                events.filter(keys_not_null),
                *key,
                *order_by,
                _side="-1" if events_first else "1",
                _event=struct_expr(value_cols),
            ),
        ]
    )
    nearest_event = backward_fill("_event") if forward else forward_fill("_event")
    matched = with_running_aggregates(
        merged, key, [*order_by, "_side"], _event=nearest_event
    ).filter("_side = 0")
    return project(
        matched,
        *df.columns,
        **{
            name: f"CASE WHEN {keys_not_null} THEN _event.{name} END"
            for name in value_cols
        },
    )
