"""Reports on quotes, earnings and ratings with all corrections applied.

After deduplication a symbol has at most one quote per day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_latest_per_key,
    project,
)
from tallyhouse.operators.rolling import with_trailing_extremes
from tallyhouse.operators.versions import get_validity_periods
from tallyhouse.sources.feeds import DELIVERY_ORDER
from tallyhouse.warehouse.market import (
    SYMBOL_DAY,
    rename_quote_columns,
    filter_valid_filings,
    trailing_eps,
)


def get_latest_quotes(feed: DataFrame, *price_columns: str) -> DataFrame:
    """Return ``price_columns`` from the last delivered quote per symbol and day, which supersedes earlier ones."""
    quotes = project(
        rename_quote_columns(feed), *SYMBOL_DAY, *DELIVERY_ORDER, *price_columns
    )
    return get_latest_per_key(quotes, SYMBOL_DAY, DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def get_valid_closes(feed: DataFrame) -> DataFrame:
    """Return the latest closing price per symbol and day, keeping only positive prices."""
    return get_latest_quotes(feed, "close_price").filter("close_price > 0")


def compute_restated_ranges(feed: DataFrame) -> DataFrame:
    """Compute the 52-week high and low, with their dates, per symbol and day from the corrected quotes."""
    return project(
        _with_52_week_range(get_latest_quotes(feed, "day_high", "day_low")),
        *SYMBOL_DAY,
        window_quotes="trailing_rows",
        high_52w="trailing_high",
        high_date="high_date",
        low_52w="trailing_low",
        low_date="low_date",
    )


def find_range_drift(market_history: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the symbols and days whose latest 52-week range in ``market_history`` differs from the restated one."""
    stored_ranges = project(
        market_history,
        *SYMBOL_DAY,
        "batch_no",
        stored_high="high_52w",
        stored_low="low_52w",
    )
    rebuilt_ranges = project(
        compute_restated_ranges(feed),
        *SYMBOL_DAY,
        rebuilt_high="high_52w",
        rebuilt_low="low_52w",
    )
    joined = get_latest_per_key(stored_ranges, SYMBOL_DAY, ["batch_no"]).join(
        rebuilt_ranges, SYMBOL_DAY
    )
    mismatches = joined.filter(
        "NOT (stored_high <=> rebuilt_high AND stored_low <=> rebuilt_low)"
    )
    return project(
        mismatches,
        *SYMBOL_DAY,
        "batch_no",
        "stored_high",
        "rebuilt_high",
        "stored_low",
        "rebuilt_low",
    )


def compute_daily_breadth(feed: DataFrame) -> DataFrame:
    """Count the symbols that advanced, declined or set a new 52-week high or low each day."""
    prior_days_window = "PARTITION BY symbol ORDER BY quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    valid_close = "if(close_price > 0, close_price, NULL)"
    price_changes = with_columns(
        _with_52_week_range(
            get_latest_quotes(feed, "close_price", "day_high", "day_low")
        ),
        move=f"{valid_close} - last({valid_close}, true) OVER ({prior_days_window})",
    )
    daily_counts = aggregate(
        price_changes,
        ["quote_date"],
        symbols="count(*)",
        advancing="count_if(move > 0)",
        declining="count_if(move < 0)",
        unchanged="count_if(move = 0)",
        new_highs="count_if(high_date = quote_date AND trailing_rows > 1)",
        new_lows="count_if(low_date = quote_date AND trailing_rows > 1)",
    )
    # An unpartitioned window is safe here: one row per day is small enough to sort in a single task.
    return with_columns(
        daily_counts,
        advance_decline_line="sum(advancing - declining) OVER (ORDER BY quote_date)",
    )


def compute_restated_trailing_eps(financials: DataFrame) -> DataFrame:
    """Compute each company's EPS over the previous four quarters, using the latest filing for each quarter."""
    quarter_key = ["company_id", "fi_year", "fi_quarter"]
    filings = project(
        filter_valid_filings(financials, "company_id"),
        *quarter_key,
        "line_no",
        "basic_eps",
    )
    return project(
        trailing_eps(
            get_latest_per_key(filings, quarter_key, ["line_no"]), "company_id"
        ),
        "company_id",
        for_year="CAST(floor(quarter_no / 4) AS int)",
        for_quarter="pmod(quarter_no, 4) + 1",
        trailing_eps="CAST(trailing_eps AS decimal(12,2))",
        quarters_filed="CAST(filings AS int)",
    )


def count_rating_transitions(companies: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count companies by rating transition between consecutive year ends, for each of the given ``years``."""
    first_year = min(years, default=0) - 1
    last_year = max(years, default=0)
    periods = project(
        get_validity_periods(companies, "company_id", "sp_rating"),
        "company_id",
        to_rating="coalesce(sp_rating, 'unrated')",
        first_end=f"greatest(year(valid_from), {first_year})",
        last_end=f"least(year(valid_until) - 1, {last_year})",
    )
    year_end_ratings = project(
        periods.filter("first_end <= last_end"),
        "*",
        rating_year="explode(sequence(first_end, last_end))",
    )
    transitions = with_columns(
        year_end_ratings,
        from_rating="lag(to_rating) OVER (PARTITION BY company_id ORDER BY rating_year)",
    )
    transition_counts = aggregate(
        transitions.filter("from_rating IS NOT NULL").filter(
            transitions.rating_year.isin(list(years))
        ),
        ["rating_year", "from_rating", "to_rating"],
        companies="count(*)",
    )
    return with_columns(
        transition_counts,
        share="companies / sum(companies) OVER (PARTITION BY rating_year, from_rating)",
    )


def _with_52_week_range(quotes: DataFrame) -> DataFrame:
    return with_trailing_extremes(quotes, "symbol", "quote_date", "day_high", "day_low")
