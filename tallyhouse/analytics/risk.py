"""Value at risk of open positions by historical simulation, using each past day's returns as a scenario.

The losses are the product of two sparse matrices, accounts by symbols and symbols by days. The product is
computed in tiles of bounded size, each covering one bucket of accounts (``book``) and one ``period`` of days.
A symbol's returns are shuffled once per bucket that holds it, and each tile emits only the largest losses
per account, which avoids generating a row per position and day.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.analytics.market import get_valid_closes
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.storage.scratch import materialize, materialize_and_count

# At these sizes, the loss matrix of one tile takes 64 MB.
_BOOK_ACCOUNTS = 125_000
_PERIOD_DAYS = 64


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return the relative ``change`` of each valid, positive close from the symbol's previous one, regardless of gaps."""
    previous_close = "lag(close_price) OVER (PARTITION BY symbol ORDER BY quote_date)"
    returns = project(
        get_valid_closes(quotes),
        "symbol",
        "quote_date",
        change=f"double(close_price) / {previous_close} - 1",
    )
    return returns.filter("change IS NOT NULL")


def value_at_risk(
    positions: DataFrame, quotes: DataFrame, tail_share: float = 0.01
) -> DataFrame:
    """Compute gross exposure, value at risk and expected shortfall for each account with valued ``positions``.

    Every day with a return is a scenario for all accounts. The tail is the worst ``tail_share`` of the
    scenarios, rounded up. ``value_at_risk`` is the smallest loss in the tail and ``expected_shortfall``
    is the mean; both are null if there are no scenarios. The number of losses collected per account is
    bounded by the number of days.
    """
    if not 0 < tail_share <= 1:
        raise ValueError("tail_share must lie in (0, 1]")
    holdings = materialize(
        positions.filter("market_value IS NOT NULL").select(
            "account_id", "symbol", "market_value"
        )
    )
    returns = materialize(compute_daily_returns(quotes))
    scenario_dates = with_columns(
        returns.select("quote_date").distinct(),
        scenario="row_number() OVER (ORDER BY quote_date) - 1",
    )
    calendar, num_scenarios = materialize_and_count(scenario_dates)
    tail_size = math.ceil(num_scenarios * Fraction(str(tail_share)))

    exposures, num_accounts = materialize_and_count(
        aggregate(
            holdings,
            ["account_id"],
            gross_exposure="CAST(sum(abs(market_value)) AS decimal(30,2))",
        )
    )
    bucketed = with_columns(
        exposures,
        book=f"pmod(xxhash64(account_id), {num_accounts // _BOOK_ACCOUNTS + 1})",
    )
    accounts = materialize(
        with_columns(
            bucketed,
            slot="row_number() OVER (PARTITION BY book ORDER BY account_id) - 1",
        )
    )
    num_books, num_slots = accounts.selectExpr(
        "coalesce(max(book), 0) + 1", "coalesce(max(slot), 0) + 1"
    ).first()

    tiles = _group_holdings_by_symbol(holdings, accounts).join(
        _group_returns_by_period(returns, calendar).hint("merge"), "symbol"
    )
    tiles = tiles.repartition(
        num_books * (num_scenarios // _PERIOD_DAYS + 1), "book", "period"
    )
    agg_exprs = {"losses": "flatten(collect_list(losses))", "days": "sum(days)"}
    tail_losses = aggregate(
        _compute_tail_losses(tiles, num_slots, num_scenarios, tail_size),
        ["book", "slot"],
        **agg_exprs,
    )
    # Pad with zero losses for the periods in which none of the account's symbols has a return.
    padded_losses = f"concat(coalesce(losses, array()), array_repeat(0D, int(least({tail_size}, {num_scenarios} - coalesce(days, 0)))))"
    ranked = with_columns(
        accounts.join(tail_losses.hint("merge"), ["book", "slot"], "left"),
        losses=f"sort_array({padded_losses}, false)",
    )
    return project(
        ranked,
        *exposures.columns,
        value_at_risk=f"get(losses, {tail_size - 1})",
        expected_shortfall=f"try_divide(aggregate(slice(losses, 1, {tail_size}), 0D, (sum, loss) -> sum + loss), {tail_size})",
    )


def _group_holdings_by_symbol(held: DataFrame, accounts: DataFrame) -> DataFrame:
    """Collect the account indices (``slots``) and market values (``amounts``) for each book and symbol."""
    indexed = held.join(accounts.hint("merge"), "account_id")
    grouped = aggregate(
        indexed,
        ["book", "symbol"],
        held="collect_list(struct(slot, double(market_value) AS amount))",
    )
    return project(grouped, "book", "symbol", slots="held.slot", amounts="held.amount")


def _group_returns_by_period(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Collect the returns (``changes``) and their day offsets (``places``) for each symbol and period."""
    with_scenario = returns.join(calendar.hint("broadcast"), "quote_date")
    indexed = with_columns(
        with_scenario,
        period=f"scenario DIV {_PERIOD_DAYS}",
        place=f"tinyint(scenario % {_PERIOD_DAYS})",
    )
    grouped = aggregate(
        indexed, ["symbol", "period"], moves="collect_list(struct(place, change))"
    )
    return project(
        grouped, "symbol", "period", places="moves.place", changes="moves.change"
    )


def _compute_tail_losses(
    tiles: DataFrame, slots: int, num_scenarios: int, tail_size: int
) -> DataFrame:
    """Return the ``tail_size`` largest ``losses`` per tile and account ``slot``, with the tile's number of ``days``.

    An account is omitted from a tile if none of its symbols has a return in that period.
    """

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.stack([batch["book"].to_numpy(), batch["period"].to_numpy()])
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[:, start].tolist(), batch[start:stop]

    def to_coo(
        columns: pa.ListArray, values: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
        return (
            rows,
            columns.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
        )

    def simulate_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (book, period), tile in groupby(split_by_tile(batches), itemgetter(0)):
            num_days = min(_PERIOD_DAYS, num_scenarios - period * _PERIOD_DAYS)
            losses = np.zeros((num_days, slots))
            has_returns = np.zeros(slots, bool)
            for _, chunk in tile:
                returns = np.zeros((num_days, len(chunk)))
                symbol_idx, day_idx, return_values = to_coo(
                    chunk["places"], chunk["changes"]
                )
                returns[day_idx, symbol_idx] = return_values
                symbol_idx, slot_idx, amounts = to_coo(chunk["slots"], chunk["amounts"])
                has_returns[slot_idx] = True
                for day in range(num_days):
                    np.subtract.at(
                        losses[day], slot_idx, amounts * returns[day].take(symbol_idx)
                    )
            losses.sort(axis=0)
            active_slots = np.flatnonzero(has_returns).astype(np.int32)
            top_k = min(tail_size, num_days)
            tail_losses = pa.ListArray.from_arrays(
                np.arange(len(active_slots) + 1) * top_k,
                losses[-top_k:, active_slots].T.ravel(),
            )
            yield pa.record_batch(
                {
                    "book": np.full(len(active_slots), book),
                    "slot": active_slots,
                    "days": np.full(len(active_slots), num_days),
                    "losses": tail_losses,
                }
            )

    sorted_tiles = tiles.sortWithinPartitions("book", "period", "symbol").drop("symbol")
    return sorted_tiles.mapInArrow(
        simulate_losses, "book bigint, slot int, days bigint, losses array<double>"
    )
