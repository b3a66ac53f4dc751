"""Test that quotes are shuffled once and incremental batches rank only a compacted price history."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from tallyhouse.operators.rolling import compact_price_history, with_trailing_extremes
from tallyhouse.session import with_settings
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.warehouse import market
from tests.helpers import (
    SMALL_TASK_SETTINGS,
    parse_date,
    make_df,
    get_physical_plan,
    values,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PRICE_SCHEMA = "k string, d date, high int, low int"


def get_shuffle_keys(df) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", key)
        for key in re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
        )
    ]


@pytest.fixture
def market_history(spark, history, sample_dir):
    lookup_dfs = [
        history.read(name) for name in ("dim_security", "financial", "dim_date")
    ]
    return lambda: market.build_market_history(
        StagedFeeds(spark, sample_dir)["daily_market"], *lookup_dfs
    )


def test_quotes_are_shuffled_only_by_symbol(spark, market_history):
    with with_settings(spark, NO_BROADCAST_SETTINGS):
        shuffle_keys = get_shuffle_keys(market_history())
    assert shuffle_keys.count("symbol") == 1 and not [
        key for key in shuffle_keys if "quote_date" in key
    ]


def test_skewed_symbol_quotes_are_preaggregated_by_day(spark, market_history):
    measures = ["seq_no", "high_52w", "high_date", "low_52w", "low_date", "pe_ratio"]
    expected = values(market_history(), *measures)
    with with_settings(
        spark, SMALL_TASK_SETTINGS | {"spark.sql.shuffle.partitions": "64"}
    ):
        df = market_history()
        assert (
            "symbol, quote_date" in get_shuffle_keys(df)
            and values(df, *measures) == expected
        )


@pytest.mark.parametrize(
    "offsets, most_rows", [([40], 2), ([40, 41, 44], 10), ([3, 59], 60)]
)
def test_compacted_history_gives_same_extremes_as_full_history(
    spark, offsets, most_rows
):
    def compute_extremes(history_df):
        combined_df = requested_df.selectExpr("*", "true AS is_asked").unionByName(
            history_df, allowMissingColumns=True
        )
        extremes_df = with_trailing_extremes(
            combined_df, "k", "d", "high", "low", 20
        ).filter("is_asked")
        return values(
            extremes_df,
            "k",
            "d",
            "trailing_high",
            "high_date",
            "trailing_low",
            "low_date",
        )

    def generate_prices(day_offsets):
        dates = [
            parse_date("1969-12-01") + datetime.timedelta(offset)
            for offset in day_offsets
        ]
        rows = [
            (key, date, *rng.choices([None, -1, 2, 3, 5, 8, 13], k=2))
            for key in "abc"
            for date in dates
        ]
        return make_df(spark, PRICE_SCHEMA, rows)

    rng = random.Random(most_rows)
    stored_df = generate_prices([*range(60), *range(0, 60, 3)])
    requested_df = generate_prices(offsets)
    compacted_df = compact_price_history(
        stored_df, requested_df, "k", "d", "high", "low", 20
    )
    assert (
        compute_extremes(compacted_df) == compute_extremes(stored_df)
        and compacted_df.count() <= 3 * most_rows
    )


def test_same_day_rows_get_same_extremes(spark):
    df = make_df(
        spark,
        PRICE_SCHEMA,
        [("a", parse_date("2020-01-01"), price, price) for price in (5, 9, 1)],
    )
    extremes_df = with_trailing_extremes(df, "k", "d", "high", "low")
    assert values(extremes_df, "trailing_high", "trailing_low") == [(9, 1)] * 3
