"""Tests for reports built on the stored warehouse: the trade mart and point-in-time lookups."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest

from tallyhouse.analytics.history import look_up_history
from tallyhouse.analytics.trade_mart import (
    GROUP,
    SUMMARY,
    refresh_trade_mart,
    trade_summary,
)
from tallyhouse.cli import main
from tallyhouse.operators.relational import conform_to_schema, with_columns
from tallyhouse.storage.store import TableStore
from tallyhouse.warehouse.tables import TABLES
from tests.helpers import (
    assert_same_rows,
    copy_warehouse,
    parse_date,
    make_df,
    count_scanned_rows,
    corrupt_files,
    values,
)

REQUEST_SCHEMA = "kind string, member string, as_of_date date"


def read_trade_summary(mart: TableStore, version: int | None = None):
    return trade_summary(mart.snapshot(version)).drop("changed_batch_no")


@pytest.fixture(scope="module")
def mart(spark, awkward, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("mart")))
    assert [
        refresh_trade_mart(store, awkward.after_batch(batch))
        for batch in (1, 2, 2, 3, 1, 4)
    ] == [1, 1, 0, 1, 0, 1]
    return store


def test_refresh_writes_only_changed_groups(mart):
    old_rows, new_rows = (
        set(map(tuple, read_trade_summary(mart, version).collect()))
        for version in (1, 2)
    )
    written_df = mart.snapshot(2).read_with_replaced(
        SUMMARY, unless_in=mart.snapshot(1)
    )
    assert old_rows & new_rows and set(values(written_df, *GROUP)) == {
        row[: len(GROUP)] for row in old_rows ^ new_rows
    }


@pytest.mark.parametrize("is_kept", [True, False])
def test_tier_change_regroups_existing_trades_without_rescanning_them(
    spark, awkward, mart, tmp_path, is_kept
):
    warehouse = copy_warehouse(awkward, tmp_path)
    mart = copy_warehouse(mart, tmp_path / "mart")
    draft = warehouse.snapshot().revision()
    draft.rewrite(
        "dim_customer",
        with_columns(
            draft.read("dim_customer"), tier="if(customer_id % 2 = 0, 9, tier)"
        ),
    )
    rebuilt_mart = TableStore(spark, str(tmp_path / "rebuilt"))
    refresh_trade_mart(rebuilt_mart, draft.commit())
    if is_kept:
        corrupt_files(warehouse, "dim_trade")
    else:
        for folder in warehouse.unused_folders(from_batch=4):
            shutil.rmtree(folder)
    main(["mart", warehouse.root, mart.root])
    assert 9 in values(read_trade_summary(mart), "tier")
    assert_same_rows(
        read_trade_summary(mart).toArrow(), read_trade_summary(rebuilt_mart).toArrow()
    )


def store_facts(spark, folder, **facts) -> TableStore:
    warehouse = TableStore(spark, str(folder))
    draft = warehouse.snapshot().next_draft()
    for name, df in facts.items():
        table = TABLES[name]
        padded_df = with_columns(
            df, **dict.fromkeys(table.stored.keys() - df.columns, "NULL")
        )
        draft.append(
            name, conform_to_schema(padded_df, table.stored), table.arrangement
        )
    draft.commit()
    return warehouse


def test_history_lookups_match_hand_computed_results(spark, tmp_path):
    day1 = parse_date("2021-03-01")
    day2 = parse_date("2021-03-02")
    one_year_later = parse_date("2022-03-01")
    balances = [
        (7, day1, 1, Decimal(50)),
        (7, day2, 2, None),
        (7, day2, 1, Decimal(-5)),
        (8, day1, 1, None),
    ]
    quotes = [
        ("AB", day1, 1, 9, *map(Decimal, (10, 99, 1))),
        ("AB", day2, 2, 1, *map(Decimal, (12, 13, 11))),
    ] * 2
    quotes += [
        ("AB", day2, 1, 5, Decimal(20), None, None),
        ("ab", day2, 1, 6, *map(Decimal, (1, 1, 1))),
    ]
    price_schema = ", ".join(
        f"{name} decimal(8,2)" for name in ("close_price", "day_high", "day_low")
    )
    warehouse = store_facts(
        spark,
        tmp_path,
        fact_cash_balances=make_df(
            spark,
            "account_id int, balance_date date, batch_no int, cash decimal(9,2)",
            balances,
        ),
        fact_market_history=make_df(
            spark,
            f"symbol string, quote_date date, batch_no int, seq_no int, {price_schema}",
            quotes,
        ),
    )
    no_match = (0, None, None, None, None)
    expected = {
        ("account", "7", day1): (1, day1, 50, 50, 50),
        ("account", "7", parse_date("2030-01-01")): (3, day2, None, 50, -5),
        ("account", "7", parse_date("2021-02-28")): no_match,
        ("security", "AB", parse_date("2022-02-28")): (5, day2, 12, 99, 1),
        ("security", "AB", one_year_later): (3, day2, 12, 13, 11),
        ("security", "AB", parse_date("2022-03-02")): no_match,
        **dict.fromkeys(
            [("account", "07", day2), ("account", "AB", day2), ("security", "7", day2)],
            no_match,
        ),
        **dict.fromkeys(
            [("broker", "7", day2), (None, None, None), ("account", "7", None)],
            no_match,
        ),
    }
    results = look_up_history(
        warehouse, make_df(spark, REQUEST_SCHEMA, [*expected, *expected])
    ).collect()
    assert (
        len(results) == len(expected)
        and {row[:3]: row[3:] for row in results} == expected
    )


def test_selective_lookup_skips_most_history_rows(spark, tmp_path):
    daily_df = spark.range(500_000).selectExpr(
        "id % 500 AS member", "DATE'2020-01-01' + int(id DIV 500) AS day"
    )
    warehouse = store_facts(
        spark,
        tmp_path,
        fact_cash_balances=with_columns(
            daily_df, account_id="member", balance_date="day", batch_no="1"
        ),
        fact_market_history=with_columns(
            daily_df, symbol="'S' || member", quote_date="day", batch_no="1"
        ),
    )
    requests = [
        (kind, member, parse_date("2022-01-10"))
        for kind, member in (("account", "3"), ("security", "S444"))
    ]
    result_df = look_up_history(warehouse, make_df(spark, REQUEST_SCHEMA, requests))
    assert values(result_df, "history_rows", by="kind") == [741, 365]
    assert count_scanned_rows(result_df) < 50_000
