"""Rolling highs and lows over a trailing window of calendar days, in constant time per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
)
from tallyhouse.operators.sizing import materialize_if_large, repartition_for_compute

DAYS_PER_YEAR = 365

# A price in cents and a date are packed into one integer, so min() gives the lowest price and its earliest date.
_DAY_BITS = 24
_DAY_OFFSET = 1 << (_DAY_BITS - 1)


def with_trailing_extremes(
    daily_prices: DataFrame,
    key: str,
    date_col: str,
    high_col: str,
    low_col: str,
    window_days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Replace ``high_col`` and ``low_col`` with their extremes over the ``window_days`` ending on each row's date.

    Adds ``trailing_high`` and ``trailing_low`` (ignoring nulls), the earliest dates on which they
    occurred as ``high_date`` and ``low_date``, and the window's row count as ``trailing_rows``.
    Prices must be whole cents. Rows with the same date get the same extremes. Each key is processed in a
    single task, so pre-aggregate hot keys to one row per day to bound their size.

    Spark recomputes a sliding frame for every row, so dates are instead split into blocks of the window
    length. Each window is then a prefix of the current block plus a suffix of the previous block,
    and both are expanding frames. To compute the suffixes, each row's prices are copied into the next block.
    """
    passthrough_cols = [
        column for column in daily_prices.columns if column not in (high_col, low_col)
    ]
    with_blocks = project(
        repartition_for_compute(daily_prices, key),
        key,
        _row=struct_expr(column for column in passthrough_cols if column != key),
        _block=f"floor(unix_date({date_col}) / {window_days})",
        _offset=f"pmod(unix_date({date_col}), {window_days})",
        _high=_pack_price_and_day(f"-{high_col}", date_col),
        _low=_pack_price_and_day(low_col, date_col),
    )
    prefix_window = (
        f"OVER (PARTITION BY {key}, _block ORDER BY _offset RANGE UNBOUNDED PRECEDING)"
    )
    with_prefixes = with_columns(
        with_blocks,
        _head_high=f"min(_high) {prefix_window}",
        _head_low=f"min(_low) {prefix_window}",
        _head_rows=f"count(*) {prefix_window}",
    )
    replicated = project(
        project(with_prefixes, "*", _echo="explode(array(0, 1))"),
        key,
        _block="_block + _echo",
        _order="_echo - 2 * _offset",
        _high="if(_echo = 1, _high, NULL)",
        _low="if(_echo = 1, _low, NULL)",
        _own="if(_echo = 1, NULL, struct(_row, _head_high, _head_low, _head_rows))",
    )
    suffix_window = (
        f"OVER (PARTITION BY {key}, _block ORDER BY _order ROWS UNBOUNDED PRECEDING)"
    )
    with_suffixes = project(
        replicated,
        key,
        "_own",
        _high=f"min(_high) {suffix_window}",
        _low=f"min(_low) {suffix_window}",
        _rows=f"count_if(_own IS NULL) {suffix_window}",
    )
    packed_high = "least(_own._head_high, _high)"
    packed_low = "least(_own._head_low, _low)"
    dtypes = dict(daily_prices.dtypes)
    return project(
        with_suffixes.filter("_own IS NOT NULL"),
        *(
            column if column == key else f"_own._row.{column}"
            for column in passthrough_cols
        ),
        trailing_rows="CAST(_own._head_rows + _rows AS int)",
        trailing_high=f"CAST(-{_unpack_price(packed_high)} AS {dtypes[high_col]})",
        high_date=_unpack_day(packed_high),
        trailing_low=f"CAST({_unpack_price(packed_low)} AS {dtypes[low_col]})",
        low_date=_unpack_day(packed_low),
    )


def compact_price_history(
    daily_prices: DataFrame,
    queries: DataFrame,
    key: str,
    date_col: str,
    high_col: str,
    low_col: str,
    window_days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Reduce ``daily_prices`` to at most one row per key and date, preserving the trailing extremes for ``queries``.

    Of the dates that fall in every queried window for a key, only those with the highest and lowest price are kept.
    """
    bounds = materialize_if_large(
        aggregate(queries, [key], _first=f"min({date_col})", _last=f"max({date_col})")
    )
    prices_in_range = daily_prices.join(bounds, key).filter(
        f"datediff(_first, {date_col}) < {window_days} AND {date_col} <= _last"
    )
    in_every_window = (
        f"datediff(_last, {date_col}) < {window_days} AND {date_col} <= _first"
    )
    extremes = aggregate(
        with_columns(
            prices_in_range, _alone=f"if({in_every_window}, NULL, {date_col})"
        ),
        [key, "_alone"],
        _high=f"min({_pack_price_and_day(f'-{high_col}', date_col)})",
        _low=f"min({_pack_price_and_day(low_col, date_col)})",
    )
    extreme_dates = f"explode(array({_unpack_day('_high')}, nullif({_unpack_day('_low')}, {_unpack_day('_high')})))"
    dtypes = dict(daily_prices.dtypes)
    price_exprs = {
        high_col: f"CAST(if({date_col} = {_unpack_day('_high')}, -{_unpack_price('_high')}, NULL) AS {dtypes[high_col]})",
        low_col: f"CAST(if({date_col} = {_unpack_day('_low')}, {_unpack_price('_low')}, NULL) AS {dtypes[low_col]})",
    }
    return project(
        with_columns(extremes, **{date_col: extreme_dates}).filter(
            f"{date_col} IS NOT NULL"
        ),
        key,
        date_col,
        **price_exprs,
    )


def _pack_price_and_day(price_expr: str, date_col: str) -> str:
    return f"CAST({price_expr} * 100 AS bigint) * {1 << _DAY_BITS} + unix_date({date_col}) + {_DAY_OFFSET}"


def _unpack_price(packed: str) -> str:
    return f"(shiftright({packed}, {_DAY_BITS}) * 0.01)"


def _unpack_day(packed: str) -> str:
    return f"date_from_unix_date(CAST(pmod({packed}, {1 << _DAY_BITS}) - {_DAY_OFFSET} AS int))"
