"""Test that fuzzy matching avoids broadcast joins, even when its input files appear small."""

from __future__ import annotations

from tallyhouse.analytics.people import find_fuzzy_matches
from tallyhouse.functions.people import MATCH_COLUMNS
from tests.helpers import make_df, get_physical_plan, values


def test_match_keys_and_variants_are_not_broadcast(spark):
    # The names are synthetic test data.
    match_schema = ", ".join(f"{column} string" for column in MATCH_COLUMNS)
    prospects = [
        {"agency_id": name, "last_name": name}
        for name in ("Zovdun", "Zovdunn", "Zovdan", "Zovdu", "Mirtem")
    ]
    customers = [{"customer_id": 1, "is_current": True, "last_name": "Zovdun"}]
    matches_df = find_fuzzy_matches(
        make_df(spark, f"agency_id string, {match_schema}", prospects),
        make_df(
            spark, f"customer_id bigint, is_current boolean, {match_schema}", customers
        ),
    )
    assert "Broadcast" not in get_physical_plan(matches_df)
    assert values(matches_df, "agency_id", "edit") == [
        ("Zovdan", "replaced"),
        ("Zovdu", "shorter"),
        ("Zovdunn", "longer"),
    ]
