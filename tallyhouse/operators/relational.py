"""Projection, aggregation and union helpers that accept SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layout import Layout


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns and add the ``derived`` ones, e.g. ``project(df, "id", day="...")``."""
    return df.selectExpr(
        *kept, *(f"{expression} AS {name}" for name, expression in derived.items())
    )


def with_columns(df: DataFrame, /, **derived: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in derived.items()}
    )


def aggregate(df: DataFrame, by: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group on ``by`` and aggregate. Spark's map-side partial aggregation makes this safe for hot keys."""
    return df.groupBy(*by).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in agg_exprs.items())
    )


def conform_to_schema(df: DataFrame, schema: Layout) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, cast to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replicate_rows(
    df: DataFrame, count_expr: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_expr`` times (at least once), indexed from 0. Large counts are split across tasks."""
    chunks = project(
        df, "*", _first=f"explode(sequence(0L, {count_expr} - 1L, {chunk}L))"
    ).hint("rebalance")
    return project(
        chunks,
        *df.columns,
        **{
            index_col: f"explode(sequence(_first, least(_first + {chunk}, {count_expr}) - 1))"
        },
    )


def struct_expr(columns: Iterable[str]) -> str:
    return f"struct({', '.join(columns)})"


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, "max_by")


def get_earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_struct = struct_expr(column for column in df.columns if column not in key)
    return aggregate(
        df, key, _row=f"{agg_func}({value_struct}, {struct_expr(order_by)})"
    ).selectExpr(*key, "_row.*")


def get_top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by an ORDER BY clause, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    ranked = with_columns(
        df,
        position=f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})",
    )
    return ranked.filter(f"position <= {n}")
