"""Account gains and time-weighted growth, computed by marking positions to market on every trading day.

To avoid one row per position and day, daily values are stored in arrays indexed by trading day: each position
has one row per month with its daily shares, and each symbol has one with its daily prices. Their products are
summed element-wise. Amounts are integer cents, and window partitions are bounded by the number of days.

One position change can produce a row for every later month, so task counts are based on that expanded row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.analytics.market import get_valid_closes
from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.storage.scratch import materialize, materialize_and_count
from tallyhouse.warehouse.trades import get_latest_records

_POSITION_KEY = ["account_id", "symbol"]
_PRICE_KEY = ["symbol", "month_no"]


def compute_monthly_performance(
    holding_changes: DataFrame, trade_records: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute ``days_invested``, ``gain`` and the time-weighted ``growth`` factor per account and month.

    A holding change takes its account, symbol and date from its trade's latest record, and is effective from the
    next trading day (any day with a quote). Each day, a position opens at the symbol's most recent prior close
    and is ignored if there is none. Daily exposure is the gross opening value of all long and short positions,
    and daily gain is their change in value at that day's close. ``growth`` is the product of
    ``1 + gain / exposure`` over the days with exposure, so purchases and sales do not count as returns.
    """
    calendar = materialize(_build_trading_calendar(quotes))
    last_month, max_trading_days = calendar.selectExpr(
        "coalesce(max(month_no), 0)", "coalesce(max(place), 1)"
    ).first()
    calendar = calendar.hint("broadcast")
    position_changes = _align_to_next_trading_day(
        materialize(_compute_daily_position_changes(holding_changes, trade_records)),
        calendar,
    )
    closes = get_valid_closes(quotes).join(calendar, "quote_date")
    prices, price_count = materialize_and_count(
        _build_monthly_price_arrays(closes, last_month, max_trading_days)
    )
    (max_position_months,) = position_changes.selectExpr(
        f"coalesce(sum({last_month} - month_no + 1), 0)"
    ).first()
    num_partitions = estimate_task_count(
        position_changes.sparkSession, max_position_months + price_count
    )

    # The shuffle hash join builds on prices and streams positions unsorted, so a skewed symbol needs no extra memory.
    shares = _build_monthly_share_arrays(
        position_changes.repartition(num_partitions, *_POSITION_KEY),
        last_month,
        max_trading_days,
    ).repartition(num_partitions, *_PRICE_KEY)
    priced_positions = shares.join(
        prices.repartition(num_partitions, *_PRICE_KEY).hint("shuffle_hash"), _PRICE_KEY
    )
    account_positions = priced_positions.repartition(
        num_partitions, "account_id", "month_no"
    )
    daily_sums = {
        f"exposure_{i}": f"sum(abs(shares[{i}]) * openings[{i}])"
        for i in range(max_trading_days)
    }
    daily_sums |= {
        f"gain_{i}": f"sum(shares[{i}] * (openings[{i + 1}] - openings[{i}]))"
        for i in range(max_trading_days)
    }
    month_lengths = aggregate(
        calendar, ["month_no", "month_start"], places="max(place)"
    ).hint("broadcast")
    daily_structs = ", ".join(
        f"struct(exposure_{i} AS exposure, gain_{i} AS gain)"
        for i in range(max_trading_days)
    )
    account_months = with_columns(
        aggregate(account_positions, ["account_id", "month_no"], **daily_sums).join(
            month_lengths, "month_no"
        ),
        days=f"filter(slice(array({daily_structs}), 1, places), day -> day.exposure > 0)",
    )
    gain_cents = "aggregate(days, CAST(0 AS decimal(30,0)), (total, day) -> CAST(total + day.gain AS decimal(30,0)))"
    return project(
        account_months.filter("size(days) > 0"),
        "account_id",
        "month_start",
        days_invested="size(days)",
        gain=f"CAST({gain_cents} * 0.01 AS decimal(30,2))",
        growth="aggregate(days, 1D, (growth, day) -> growth * (1 + day.gain / day.exposure))",
    )


def _build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return each ``quote_date`` with its month's dense rank and its 1-based index (``place``) within that month."""
    trading_days = project(
        quotes, quote_date="dm_date", month_start="trunc(dm_date, 'month')"
    ).distinct()
    return with_columns(
        trading_days,
        place="row_number() OVER (PARTITION BY month_start ORDER BY quote_date)",
        month_no="dense_rank() OVER (ORDER BY month_start)",
    )


def _compute_daily_position_changes(
    holding_changes: DataFrame, trade_records: DataFrame
) -> DataFrame:
    quantity_deltas = project(
        holding_changes,
        "seq_no",
        t_id="hh_t_id",
        moved="bigint(hh_after_qty) - hh_before_qty",
    ).distinct()
    trades = get_latest_records(
        trade_records,
        "t_ca_id AS account_id",
        "t_s_symb AS symbol",
        f"{date_of('t_dts')} AS day",
    )
    return aggregate(
        quantity_deltas.join(trades, "t_id"),
        [*_POSITION_KEY, "day"],
        moved="sum(moved)",
    ).filter("moved <> 0")


def _align_to_next_trading_day(
    position_changes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the ``month_no`` and ``place`` of the next trading day to each change, dropping changes that have none."""
    trading_days = project(
        calendar, day="quote_date", position="struct(month_no, place)"
    )
    all_days = aggregate(
        union_all([position_changes.select("day").distinct(), trading_days]),
        ["day"],
        position="min(position)",
    )
    next_day_expr = "min(position) OVER (ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    next_trading_days = (
        project(all_days, "day", position=next_day_expr)
        .filter("position IS NOT NULL")
        .select("day", "position.*")
    )
    return position_changes.join(next_trading_days.hint("broadcast"), "day")


def _build_monthly_share_arrays(
    position_changes: DataFrame, last_month: int, max_trading_days: int
) -> DataFrame:
    """Build an array of ``shares`` by trading day for each position and month in which it changes or is open."""
    collect_changes = "collect_list(struct(place, moved))"
    monthly_changes = aggregate(
        position_changes,
        [*_POSITION_KEY, "month_no"],
        moves=collect_changes,
        net="sum(moved)",
    )
    window = f"OVER (PARTITION BY {', '.join(_POSITION_KEY)} ORDER BY month_no)"
    periods = with_columns(
        monthly_changes,
        held=f"sum(net) {window}",
        until=f"lead(month_no - 1, 1, {last_month}) {window}",
    )
    shares_on_day = "aggregate(moves, held, (shares, move) -> shares - if(move.place > day, move.moved, 0))"
    share_arrays = with_columns(
        periods,
        own=f"transform(sequence(1, {max_trading_days}), day -> {shares_on_day})",
    )
    return _forward_fill_months(
        with_columns(share_arrays, until="if(held = 0, month_no, until)"),
        _POSITION_KEY,
        "shares",
    )


def _build_monthly_price_arrays(
    closes: DataFrame, last_month: int, max_trading_days: int
) -> DataFrame:
    """Build ``openings`` per symbol and month: cents for each trading day plus the next, null until the first close."""
    collect_closes = (
        "sort_array(collect_list(struct(place, bigint(close_price * 100) AS cents)))"
    )
    monthly_closes = with_columns(
        aggregate(closes, ["symbol", "month_no"], closes=collect_closes),
        held="element_at(closes, -1).cents",
    )
    window = "OVER (PARTITION BY symbol ORDER BY month_no)"
    periods = with_columns(
        monthly_closes,
        before=f"lag(held) {window}",
        until=f"lead(month_no - 1, 1, {last_month}) {window}",
    )
    price_on_day = "aggregate(closes, before, (price, close) -> if(close.place < day, close.cents, price))"
    price_arrays = with_columns(
        periods,
        own=f"transform(sequence(1, {max_trading_days + 1}), day -> {price_on_day})",
    )
    return _forward_fill_months(price_arrays, ["symbol"], "openings")


def _forward_fill_months(
    monthly_arrays: DataFrame, key_columns: list[str], output_column: str
) -> DataFrame:
    """Keep each month's ``own`` array and forward-fill its month-end value (``held``) through month ``until``."""
    exploded = project(
        monthly_arrays,
        *key_columns,
        "own",
        "held",
        first="month_no",
        month_no="explode(sequence(month_no, until))",
    )
    return project(
        exploded,
        *key_columns,
        "month_no",
        **{output_column: "if(month_no = first, own, array_repeat(held, size(own)))"},
    )
