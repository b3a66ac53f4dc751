"""Tests that block-wise value at risk matches a brute-force calculation over all accounts and dates."""

from __future__ import annotations

import datetime
import math
import random
from decimal import Decimal
from itertools import pairwise

import pytest

from tallyhouse.analytics import risk
from tests.helpers import parse_date, make_df, values


@pytest.mark.parametrize("tail_share", [0.125, 0.75])
def test_blockwise_value_at_risk_matches_full_historical_simulation(
    spark, monkeypatch, tail_share
):
    monkeypatch.setattr(risk, "_BOOK_ACCOUNTS", 12)
    monkeypatch.setattr(risk, "_PERIOD_DAYS", 8)
    rng = random.Random(5)
    dates = [parse_date("2022-01-01") + datetime.timedelta(2 * n) for n in range(30)]
    closes = {
        symbol: [
            (date, rng.randrange(50, 150)) for date in sorted(rng.sample(dates, count))
        ]
        for symbol, count in zip("ABCDEF", (30, 20, 9, 3, 2, 1))
    }
    quotes = [
        {
            "dm_s_symb": symbol,
            "dm_date": date,
            "dm_close": Decimal(close),
            "batch_no": 1,
            "seq_no": 1,
        }
        for symbol in closes
        for date, close in closes[symbol]
    ]
    returns = {
        (symbol, curr[0]): curr[1] / prev[1] - 1
        for symbol in closes
        for prev, curr in pairwise(closes[symbol])
    }
    portfolios = {
        n: [(symbol, rng.randrange(-99, 99)) for symbol in rng.choices("ABCDEFG", k=2)]
        for n in range(30)
    }
    rows = [
        (account, symbol, Decimal(amount))
        for account in portfolios
        for symbol, amount in portfolios[account]
    ]
    positions_df = make_df(
        spark, "account_id bigint, symbol string, market_value decimal(28,2)", rows
    )

    risk_df = risk.value_at_risk(
        positions_df, make_df(spark, "daily_market", quotes), tail_share
    )
    actual = values(risk_df, "account_id", "value_at_risk", "expected_shortfall")
    for row, (account, holdings) in zip(actual, portfolios.items(), strict=True):
        losses = [
            -sum(amount * returns.get((symbol, date), 0) for symbol, amount in holdings)
            for date in dates[1:]
        ]
        tail_losses = sorted(losses, reverse=True)[
            : math.ceil(len(losses) * tail_share)
        ]
        assert row == pytest.approx(
            (account, tail_losses[-1], sum(tail_losses) / len(tail_losses)), rel=1e-9
        )
