"""Business rules for companies, quotes and trades."""

from __future__ import annotations

# The credit rating scale, from best to worst.
CREDIT_RATINGS = tuple(
    "AAA AA+ AA AA- A+ A A- BBB+ BBB BBB- BB+ BB BB- B+ B B- CCC+ CCC CCC- CC C D".split()
)

# Trade types that execute immediately, and terminal trade statuses.
MARKET_ORDER_TYPES = ("TMB", "TMS")
CLOSING_STATUSES = ("CMPT", "CNCL")


def is_valid_rating(rating: str) -> str:
    return f"({rating} IN {CREDIT_RATINGS})"


def is_low_grade(rating: str) -> str:
    """Check whether a rating is below investment grade; null for an invalid rating."""
    return f"CASE WHEN {is_valid_rating(rating)} THEN NOT ({rating} LIKE 'A%' OR {rating} LIKE 'BBB%') END"


def pe_ratio(close: str, earnings_per_share: str) -> str:
    """Return the price-to-earnings ratio to two decimal places; null for zero earnings or on overflow."""
    return f"try_cast(try_divide({close}, {earnings_per_share}) AS decimal(10,2))"


def dividend_yield(dividend: str, close: str) -> str:
    """Return the dividend as a percentage of the price; null for a zero price or on overflow."""
    return f"try_cast(try_divide({dividend} * 100, {close}) AS decimal(5,2))"


def opens_trade(status: str, trade_type: str) -> str:
    """Check whether a status event creates the trade. Market orders may skip the pending state."""
    return f"({status} = 'PNDG' OR {status} = 'SBMT' AND {trade_type} IN {MARKET_ORDER_TYPES})"


def closes_trade(status: str) -> str:
    return f"({status} IN {CLOSING_STATUSES})"
