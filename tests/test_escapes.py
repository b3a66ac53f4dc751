"""Tests that source text is unescaped, and that text without escapes skips the three replacement passes."""

from __future__ import annotations

from tallyhouse.sources.delimited import _unescape
from tests.helpers import make_df, get_physical_plan, values


def test_unescapes_only_text_containing_percent_sign(spark):
    raw_texts = ["plain", "", None, "a%0Ab%0Dc", "100%25", "%250A", "50%"]
    raw_df = make_df(spark, "place int, text string", enumerate(raw_texts)).repartition(
        1
    )
    unescaped_df = raw_df.selectExpr("place", f"{_unescape('text')} AS text")

    assert values(unescaped_df, "text", by="place") == [
        "plain",
        "",
        None,
        "a\nb\rc",
        "100%",
        "%0A",
        "50%",
    ]
    assert "if (Contains(text" in get_physical_plan(unescaped_df)
