"""Tests for the physical plan properties that keep jobs efficient at scale."""

from __future__ import annotations

import re

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.relational import get_top_n_per_key
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.operators.versions import build_history, join_version_as_of
from tallyhouse.session import with_settings
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.keyed_reads import read_among
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore
from tallyhouse.warehouse.accounts import account_versions
from tallyhouse.warehouse.customers import build_customer_versions
from tallyhouse.warehouse.market import SYMBOL_MONTH, get_required_months
from tests.helpers import parse_date, make_df, get_physical_plan, values


@pytest.fixture
def feeds(spark, sample_dir) -> StagedFeeds:
    return StagedFeeds(spark, sample_dir)


def test_batch_filter_is_pushed_down_to_scan(feeds):
    assert "EqualTo(batch_no,2)" in get_physical_plan(
        feeds.batch(2).feed("cash_transactions")
    )


def test_cash_reports_prune_free_text_column(spark, sample_dir):
    assert "ct_name" not in get_physical_plan(
        QUERIES["account_monthly_statements"](spark, sample_dir)
    )


def test_xml_is_parsed_once_and_only_if_needed(spark, sample_dir, feeds):
    actions = feeds["customer_actions"]
    parsed_dfs = (
        build_customer_versions(actions),
        account_versions(actions),
        QUERIES["customer_alerts"](spark, sample_dir),
    )
    assert [get_physical_plan(df).count("from_xml(") for df in parsed_dfs] == [1, 1, 1]
    assert "body" not in get_physical_plan(build_customer_versions(actions, ()))
    assert "body" not in get_physical_plan(account_versions(actions, described=False))


def test_52_week_extremes_use_two_shuffles_and_no_sliding_window(spark, sample_dir):
    plan = get_physical_plan(QUERIES["restated_52_week_extremes"](spark, sample_dir))
    assert plan.count("specifiedwindowframe(") == plan.count("unboundedpreceding") > 0
    assert plan.count("Exchange") == 2


def test_top_n_applies_partial_limit_before_shuffle(feeds):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(get_top_n_per_key(feeds["trades"], ["t_ca_id"], "t_qty", 5)),
    )


def test_key_filter_is_pushed_down_to_every_scan_of_upserted_table(
    spark, tmp_path, tiny_tasks
):
    draft = TableStore(spark, str(tmp_path)).snapshot().next_draft()
    for df in (spark.range(100), spark.range(90, 110)):
        draft.upsert("t", df, ["id"], arrangement=StorageLayout(["id"]))
    plan = get_physical_plan(read_among(draft, "t", spark.range(95, 120)))
    assert (
        plan.count("GreaterThanOrEqual(id,95)")
        == plan.count("FileScan parquet [id")
        == 3
    )


def test_upserts_are_resolved_by_single_join_after_bloom_filter(spark, tmp_path):
    draft = TableStore(spark, str(tmp_path)).snapshot().next_draft()
    for i in range(8):
        draft.upsert(
            "t", spark.range(100 * i, 1000).selectExpr("id", f"{i} AS turn"), ["id"]
        )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(draft.read("t")).count("Join") == 1
    key_filter = BloomFilter(
        spark.range(50, 1000, 300).selectExpr("int(id) AS id"), "id"
    )
    assert values(draft.read("t", key_filter), "id", "turn") == [
        (50, 0),
        (350, 3),
        (650, 6),
        (950, 7),
    ]


def test_old_quote_extends_lookback_only_for_its_own_symbol(spark):
    quotes = [
        {"dm_date": parse_date(date), "dm_s_symb": symbol}
        for date, symbol in (("2017-06-01", "A"), ("2022-06-01", "B"))
    ]
    symbol_dates_df = spark.range(3000).selectExpr(
        "DATE'2015-01-01' + int(id) AS quote_date",
        "explode(array('A', 'B', 'C')) AS symbol",
    )
    filtered_rows = values(
        BloomFilter(
            get_required_months(make_df(spark, "daily_market", quotes)), *SYMBOL_MONTH
        )(symbol_dates_df),
        "symbol",
        "quote_date",
    )
    for quote in quotes:
        lookback_days = {
            (quote["dm_date"] - date).days
            for symbol, date in filtered_rows
            if symbol == quote["dm_s_symb"]
        }
        assert set(range(365)) <= lookback_days <= set(range(-30, 396))
    assert len(filtered_rows) == 2 * (365 + 30)


def test_as_of_join_supports_aqe_skew_handling(spark):
    date_expr = "date_from_unix_date(int(id % 900))"
    changes = spark.range(300).selectExpr(
        "id", "id % 100 AS k", f"{date_expr} AS effective_date"
    )
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 100) AS k", f"{date_expr} AS d"
    )
    history = materialize(build_history(changes, "k", ["id"]))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with with_settings(spark, settings):
        joined = join_version_as_of(facts, history, "k", "d", "version")
        assert len(joined.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined)
