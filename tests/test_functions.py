"""Tests for scalar functions against hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest

from tallyhouse.functions import dates, market, parsing, people
from tests.helpers import parse_date, make_df, moment


def _to_sql_literal(value) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return "CAST(NULL AS string)" if value is None else str(value)


CASES = [
    (people.format_phone, ("1", "415", "5550100", "007"), "+1 (415) 5550100007"),
    (people.format_phone, ("", "415", "5550100", None), "(415) 5550100"),
    (people.format_phone, ("1", None, "5550100", ""), "5550100"),
    (people.format_phone, ("1", "415", "", "007"), ""),
    *(
        (people.normalize_gender, (raw,), normalized)
        for raw, normalized in [("f", "F"), ("x", "U"), ("", None), (None, None)]
    ),
    *(
        (market.is_low_grade, (rating,), is_low)
        for rating, is_low in [
            ("BBB-", False),
            ("BB+", True),
            ("AAA+", None),
            ("a", None),
        ]
    ),
    (market.pe_ratio, (Decimal("50.00"), Decimal("2.50")), Decimal("20.00")),
    (market.pe_ratio, (Decimal("0.01"), Decimal("-2.00")), Decimal("-0.01")),
    (market.pe_ratio, (Decimal("50.00"), Decimal("0.00")), None),
    (market.dividend_yield, (Decimal("1.25"), Decimal("50.00")), Decimal("2.50")),
    (market.dividend_yield, (Decimal("10.00"), Decimal("1.00")), None),
    *(
        (parsing.to_flag, (text,), flag)
        for text, flag in [("tRuE", True), ("0", False), ("yes", None), ("", None)]
    ),
    *(
        (parsing.to_id, (text,), number)
        for text, number in [("007", 7), ("-7", None), ("7\n", None), ("9" * 20, None)]
    ),
    (partial(parsing.to_number, kind="decimal(5,2)"), ("123456",), None),
    (parsing.to_date, ("2020-02-29",), parse_date("2020-02-29")),
    *(
        (parsing.to_date, (text,), None)
        for text in ("2021-02-29", "2020-2-9", "2020-02-29 00:00", "0000-01-01")
    ),
    (parsing.to_compact_date, ("18500101",), parse_date("1850-01-01")),
    (parsing.to_compact_date, ("2020011",), None),
    (parsing.to_compact_timestamp, ("20210314-023000",), moment("2021-03-14 02:30:00")),
    *(
        (parsing.to_compact_timestamp, (text,), None)
        for text in ("20210314-240000", "20210314-235960", "")
    ),
    (parsing.empty_to_null, ("it's \\ ${x}",), "it's \\ ${x}"),
]


@pytest.mark.parametrize(("function", "arguments", "expected"), CASES)
def test_scalar_function(spark, function, arguments, expected):
    assert (
        spark.range(1).selectExpr(function(*map(_to_sql_literal, arguments))).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("figures", "nameplate"),
    [
        (
            {
                "net_worth": 2_000_000,
                "income": 40_000,
                "age": 24,
                "number_credit_cards": 8,
            },
            "HighValue+Expenses+MoneyAlert+Spender+Inherited",
        ),
        (
            {"net_worth": 1_000_000, "income": 50_000, "age": 46, "credit_rating": 600},
            "Boomer",
        ),
        ({"income": 0}, ""),
    ],
)
def test_marketing_nameplate(spark, figures, nameplate):
    assert (
        make_df(spark, "prospects", [figures])
        .selectExpr(people.marketing_nameplate())
        .first()[0]
        == nameplate
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    elapsed = dates.seconds_between(
        "TIMESTAMP_NTZ'2021-03-13 12:00:00'", "TIMESTAMP_NTZ'2021-03-14 12:00:00.5'"
    )
    assert spark.sql(f"SELECT {elapsed}").first()[0] == Decimal("86400.5")
