"""Daily quotes with their 52-week range, price-earnings ratio and dividend yield.

Quotes are shuffled once, by symbol, for the window functions and all lookups. If a symbol is a hot key, those
steps run on one aggregated row per symbol and day (bounded by the calendar), and the result is joined back to the quotes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import quarter_number, quarter_number_of
from tallyhouse.functions.market import dividend_yield, pe_ratio
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.rolling import (
    DAYS_PER_YEAR,
    compact_price_history,
    with_trailing_extremes,
)
from tallyhouse.operators.scan import has_hot_key
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.operators.versions import join_current_version, join_version_as_of
from tallyhouse.warehouse.companies import SECURITY_REF_COLUMNS
from tallyhouse.warehouse.static import with_date_keys

SYMBOL_DAY = ["symbol", "quote_date"]
SYMBOL_MONTH = ["symbol", "trunc(quote_date, 'month')"]
_NUM_TRAILING_QUARTERS = 4
_SECURITY_LOOKUP_COLUMNS = (*SECURITY_REF_COLUMNS, "dividend", "eps_by_quarter")


def rename_quote_columns(feed: DataFrame) -> DataFrame:
    """Rename the quote feed's columns to match the warehouse schema."""
    return project(
        feed,
        "batch_no",
        "seq_no",
        symbol="dm_s_symb",
        quote_date="dm_date",
        close_price="dm_close",
        day_high="dm_high",
        day_low="dm_low",
        volume="dm_vol",
    )


def filter_valid_filings(financials: DataFrame, company_key: str) -> DataFrame:
    """Keep the filings that have a company key, a year, a valid quarter and earnings per share (EPS)."""
    return financials.filter(
        f"{company_key} IS NOT NULL AND fi_year IS NOT NULL AND fi_quarter BETWEEN 1 AND 4 AND basic_eps IS NOT NULL"
    )


def trailing_eps(filings: DataFrame, company_key: str) -> DataFrame:
    """Sum EPS over the previous four quarters for each ``company_key`` and ``quarter_no``.

    Each filing is exploded into the four quarters it contributes to, so quotes can use an equi-join.
    """
    filing_quarter = quarter_number("fi_year", "fi_quarter")
    exploded_filings = project(
        filter_valid_filings(filings, company_key),
        company_key,
        "basic_eps",
        quarter_no=f"explode(sequence({filing_quarter} + 1, {filing_quarter} + {_NUM_TRAILING_QUARTERS}))",
    )
    return aggregate(
        exploded_filings,
        [company_key, "quarter_no"],
        trailing_eps="sum(basic_eps)",
        filings="count(*)",
    )


def join_trailing_eps(
    quotes: DataFrame, financials: DataFrame, company_key: str = "sk_company_id"
) -> DataFrame:
    """Add ``trailing_eps`` from the filings of the same company version, or from the filings of
    all the company's versions if ``company_key="company_id"``."""
    earnings = materialize_if_large(
        trailing_eps(financials, company_key).drop("filings")
    )
    return with_columns(quotes, quarter_no=quarter_number_of("quote_date")).join(
        earnings, [company_key, "quarter_no"], "left"
    )


def build_market_history(
    feed: DataFrame,
    securities: DataFrame,
    financials: DataFrame,
    dates: DataFrame,
    *,
    earnings_by: str = "sk_company_id",
) -> DataFrame:
    """Build one row per quote in the initial batch, joined to the security version as of the quote date."""
    versions = _with_eps_by_quarter(securities, financials, earnings_by)

    def enrich_prices(prices: DataFrame) -> DataFrame:
        return join_version_as_of(
            _with_52_week_range(prices),
            versions,
            "symbol",
            "quote_date",
            *_SECURITY_LOOKUP_COLUMNS,
        )

    return _with_ratios(
        _enrich_quotes(rename_quote_columns(feed), enrich_prices), dates
    )


def get_required_months(feed: DataFrame) -> DataFrame:
    """Return each ``symbol`` with the months in its quotes' one-year lookback, as month-start ``quote_date`` values."""
    return get_lookback_months(rename_quote_columns(feed))


def get_lookback_months(symbol_dates: DataFrame) -> DataFrame:
    """Return the ``SYMBOL_MONTH`` values that overlap the one-year lookback of each ``symbol`` and ``quote_date``."""
    first_month = f"trunc(quote_date - {DAYS_PER_YEAR - 1}, 'month')"
    month_ranges = project(
        symbol_dates, "symbol", first=first_month, last=SYMBOL_MONTH[1]
    ).distinct()
    return project(
        month_ranges,
        "symbol",
        quote_date="explode(sequence(first, last, INTERVAL 1 MONTH))",
    )


def build_incremental_market_history(
    stored_prices: DataFrame | Future[DataFrame],
    feed: DataFrame,
    securities: DataFrame,
    financials: DataFrame,
    dates: DataFrame,
    *,
    earnings_by: str = "sk_company_id",
) -> DataFrame:
    """Build one row per quote in an incremental batch, joined to the current security version.

    The 52-week range includes ``stored_prices``, which only needs to cover the months from ``get_required_months``.
    It may be a pending future, since the work that does not depend on it runs first.
    """
    quotes = rename_quote_columns(feed)
    versions = _with_eps_by_quarter(securities, financials, earnings_by)

    def enrich_prices(prices: DataFrame) -> DataFrame:
        stored_df = (
            stored_prices.result()
            if isinstance(stored_prices, Future)
            else stored_prices
        )
        price_history = project(stored_df, *SYMBOL_DAY, high="day_high", low="day_low")
        compacted_history = compact_price_history(
            price_history, quotes, "symbol", "quote_date", "high", "low"
        )
        prices_with_range = _with_52_week_range(
            union_all([with_columns(prices, is_new="true"), compacted_history])
        )
        return join_current_version(
            prices_with_range.filter("is_new"),
            versions,
            "symbol",
            *_SECURITY_LOOKUP_COLUMNS,
        )

    return _with_ratios(_enrich_quotes(quotes, enrich_prices), dates)


def _enrich_quotes(
    quotes: DataFrame, enrich_prices: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop quotes without a symbol or date, then add the columns ``enrich_prices`` derives from the daily ``high`` and ``low``."""
    quotes = quotes.filter("symbol IS NOT NULL AND quote_date IS NOT NULL")
    if not has_hot_key(quotes, ["symbol"]):
        return enrich_prices(with_columns(quotes, high="day_high", low="day_low"))
    return quotes.join(
        enrich_prices(
            aggregate(quotes, SYMBOL_DAY, high="max(day_high)", low="min(day_low)")
        ),
        SYMBOL_DAY,
    )


def _with_eps_by_quarter(
    securities: DataFrame, financials: DataFrame, company_key: str
) -> DataFrame:
    """Add a map from quarter to ``trailing_eps``, which avoids shuffling quotes by company for the lookup."""
    eps_map_expr = "map_from_entries(collect_list(struct(quarter_no, trailing_eps)))"
    earnings = aggregate(
        trailing_eps(financials, company_key),
        [company_key],
        eps_by_quarter=eps_map_expr,
    )
    return securities.join(materialize_if_large(earnings), company_key, "left")


def _with_52_week_range(daily_prices: DataFrame) -> DataFrame:
    prices_with_range = with_trailing_extremes(
        daily_prices, "symbol", "quote_date", "high", "low"
    )
    return prices_with_range.withColumnsRenamed(
        {"trailing_high": "high_52w", "trailing_low": "low_52w"}
    )


def _with_ratios(quotes: DataFrame, dates: DataFrame) -> DataFrame:
    quotes_with_ratios = with_columns(
        with_columns(
            quotes,
            trailing_eps=f"try_element_at(eps_by_quarter, {quarter_number_of('quote_date')})",
        ),
        pe_ratio=pe_ratio("close_price", "trailing_eps"),
        dividend_yield=dividend_yield("dividend", "close_price"),
    ).drop("eps_by_quarter")
    return with_date_keys(
        quotes_with_ratios,
        dates,
        date_key="quote_date",
        high_52w_date_key="high_date",
        low_52w_date_key="low_date",
    )
