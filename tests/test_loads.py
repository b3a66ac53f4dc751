"""End-to-end load tests: output tables and behavior on repeated, interrupted or out-of-order loads."""

from __future__ import annotations

import re
import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from tallyhouse.operators.relational import with_columns, get_latest_per_key
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.loading import MissingBatchError, load_batches, load_extracts
from tallyhouse.quality.constraints import ConstraintViolationError
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.landing import build_landing_folder_writer
from tallyhouse.warehouse.tables import TABLES
from tests.extract_files import deliver
from tests.helpers import (
    assert_same_rows,
    backdate_file,
    copy_warehouse,
    corrupt_files,
    values,
)

UPSERT_QUERIES = {
    "dim_customer": "inc_customer_merge",
    "dim_account": "inc_account_merge",
    "dim_trade": "inc_trade_upsert",
    "prospect": "inc_prospect_upsert",
    "fact_watches": "inc_watches",
    "di_messages": "message_log",
}
APPEND_QUERIES = {
    "fact_cash_balances": "inc_cash_balances",
    "fact_holdings": "inc_holdings",
    "fact_market_history": "inc_market_history",
}


@pytest.mark.parametrize(
    ("dimension", "natural"),
    [
        ("customer", "customer_id"),
        ("account", "account_id"),
        ("company", "company_id"),
        ("security", "symbol"),
    ],
)
def test_surrogate_keys_are_stable_and_reference_the_correct_version(
    awkward, dimension, natural
):
    surrogate_key = f"sk_{dimension}_id"
    versions = set(
        values(awkward.read(f"dim_{dimension}"), surrogate_key, natural, "version")
    )
    assert (
        set(
            values(
                awkward.snapshot(1).read(f"dim_{dimension}"),
                surrogate_key,
                natural,
                "version",
            )
        )
        <= versions
    )
    for name in (
        name for name, table in TABLES.items() if surrogate_key in table.internal
    ):
        linked_df = awkward.read(name).filter(
            f"{surrogate_key} IS NOT NULL OR {dimension}_version IS NOT NULL"
        )
        assert (
            set()
            < set(values(linked_df, surrogate_key, natural, f"{dimension}_version"))
            <= versions
        )


def test_superseded_on_is_earliest_effective_date_of_later_versions(awkward):
    versions = values(
        awkward.read("dim_account"),
        "account_id",
        "version",
        "effective_date",
        "superseded_on",
    )
    for account_id, version, _, superseded_on in versions:
        later_dates = [
            date
            for other_id, other_version, date, _ in versions
            if other_id == account_id and other_version > version
        ]
        assert superseded_on == min(later_dates, default=None)


def test_batch_messages_are_logged_between_start_and_end_markers(awkward):
    for batch_no in (1, 2, 3, 4):
        messages = values(
            awkward.read("di_messages").filter(f"batch_no = {batch_no}"),
            "message_text",
            by="message_time",
        )
        assert (messages[0], messages[-1]) == ("start", "end")


def test_historical_load_from_extract_files(history):
    customers_df, accounts_df, trades_df = map(
        history.read, ("dim_customer", "dim_account", "dim_trade")
    )
    assert values(
        customers_df,
        "version",
        "email1",
        "gender",
        "national_tax_rate",
        "agency_id",
        "marketing_nameplate",
    ) == [
        (1, "al@mail.example", "F", Decimal("0.25"), None, None),
        (2, None, "F", Decimal("0.25"), "A", "HighValue"),
    ]
    assert values(accounts_df, "version", "broker_id", "account_desc") == [
        (1, 5, "Savings"),
        (2, None, "Savings"),
    ]
    assert values(
        trades_df,
        "trade_id",
        "create_time_key",
        "close_time_key",
        "account_version",
        "company_id",
    ) == [
        (100, 90000, 91000, 1, 42),
        (101, 90000, None, 2, 42),
    ]
    assert values(history.read("fact_cash_balances"), "cash", by="balance_date") == [
        100,
        70,
        5,
    ]
    assert values(
        history.read("fact_market_history"),
        "date_key",
        "pe_ratio",
        "dividend_yield",
        "low_52w",
    ) == [
        (20160502, 20, Decimal("2.50"), 45),
        (20170707, None, Decimal("2.50"), 49),
    ]
    watches = values(
        history.read("fact_watches"), "placed_date_key", "removed_date_key"
    )
    assert watches == [(20160502, 20160503), (20160504, None)]
    assert values(history.read("prospect"), "agency_id", "is_customer") == [
        ("A", True),
        ("B", False),
        ("C", False),
    ]
    assert values(history.read("audit"), "file_name", "attribute") == [
        ("FINWIRE2016Q1_audit.csv", "FW_CMP")
    ]


def test_data_quality_issues_are_reported_without_failing_the_load(updated):
    alerts_df = updated.read("di_messages").filter(
        "message_type = 'Alert' AND batch_no = 1"
    )
    assert values(alerts_df, "message_source", "message_text", "message_data") == [
        ("DimCompany", "Invalid SPRating", "CO_ID = 42, CO_SP_RATE = ZZ"),
        ("DimCustomer", "DOB out of range", "C_ID = 1, C_DOB = 1917-07-06"),
        ("DimCustomer", "Invalid customer tier", "C_ID = 1, C_TIER = 7"),
        ("DimTrade", "Invalid trade commission", "T_ID = 100, T_COMM = 20.01"),
        ("FactMarketHistory", "No earnings for company", "DM_S_SYMB = AB"),
    ]
    quarantined = values(updated.read("quarantine"), "batch_no", "file_name")
    assert quarantined == [
        (1, "FINWIRE2016Q1"),
        (1, "TaxRate.txt"),
        (1, "Trade.txt"),
        (2, "CashTransaction.txt"),
    ]
    checks_df = updated.read("load_checks").filter(
        "table_name = 'dim_account' AND (violations > 0 OR rule = 'unique')"
    )
    assert values(
        checks_df, "batch_no", "column_name", "rule", "checked_rows", "violations"
    ) == [
        (1, "broker_id", "not_null", 2, 1),
        (1, "sk_account_id", "unique", 2, 0),
        (2, "sk_account_id", "unique", 1, 0),
    ]


def test_incremental_load_from_extract_files(updated):
    current_df = updated.read("dim_customer").filter("is_current")
    assert values(current_df, "version", "status", "phone1", "agency_id") == [
        (3, "INACTIVE", "+1 (415) 5550100", "A")
    ]
    assert values(
        updated.read("dim_account").filter("account_id = 11"),
        "customer_version",
        "broker_id",
    ) == [(3, 5)]
    closed_trade_df = updated.read("dim_trade").filter("trade_id = 101")
    assert values(
        closed_trade_df,
        "status",
        "create_date_key",
        "close_date_key",
        "customer_version",
    ) == [("Done", 20160504, 20170708, 2)]
    assert values(
        updated.read("fact_cash_balances").filter("batch_no = 2"), "cash"
    ) == [6]
    assert values(
        updated.read("fact_holdings").filter("batch_no = 2"), "current_price"
    ) == [10]
    assert values(
        updated.read("fact_market_history").filter("batch_no = 2"),
        "high_52w",
        "low_52w",
    ) == [(60, 48)]
    assert values(updated.read("fact_watches"), "removed_date_key") == [
        20160503,
        20170708,
    ]
    counts_df = updated.read("di_messages").filter(
        "message_type = 'Status' AND batch_no = 2"
    )
    assert dict(values(counts_df, "message_text", "message_data")) == {
        "Source rows": "3",
        "Inserted rows": "1",
        "Updated rows": "1",
    }


def test_strict_mode_does_not_commit_batch_with_violations(spark, history, tmp_path):
    warehouse = copy_warehouse(history, tmp_path)
    with pytest.raises(
        ConstraintViolationError, match=r"dim_customer.city \(not_null\)"
    ):
        load_extracts(
            spark, deliver(tmp_path, 2), warehouse.root, 2, LoadOptions(strict=True)
        )
    assert warehouse.last_version() == 1


def test_load_fails_when_previous_batch_or_files_are_missing(spark, history, tmp_path):
    warehouse = copy_warehouse(history, tmp_path)
    with pytest.raises(MissingBatchError):
        load_extracts(spark, deliver(tmp_path, 3), warehouse.root, 3)
    with pytest.raises(FileNotFoundError):
        load_extracts(spark, str(tmp_path / "nothing"), warehouse.root, 2)
    assert warehouse.last_version() == 1


def test_streaming_query_picks_up_late_batch_with_old_file_timestamps(
    history, tmp_path
):
    warehouse = copy_warehouse(history, tmp_path)
    landing_dir = tmp_path / "landing"
    deliver(landing_dir, 3)
    query = build_landing_folder_writer(str(landing_dir), warehouse).start()
    try:
        query.processAllAvailable()
        late_batch_dir = deliver(tmp_path, 2)
        backdate_file(f"{late_batch_dir}/BatchDate.txt", days=60)
        shutil.move(late_batch_dir, landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.last_version() == 3


def test_incremental_load_skips_unneeded_historical_files(
    spark, history, tmp_path, tiny_tasks
):
    warehouse = copy_warehouse(history, tmp_path)
    batch_dir = deliver(tmp_path, 2)
    revision = warehouse.snapshot().revision()
    quote_df = revision.read("fact_market_history").filter("quote_date = '2016-05-02'")
    monthly_df = with_columns(
        quote_df,
        quote_date="explode(sequence(DATE'2010-01-15', DATE'2016-04-15', INTERVAL 1 MONTH))",
    )
    revision.append(
        "fact_market_history",
        with_columns(
            monthly_df, day_high="CAST(2100 - year(quote_date) AS decimal(8,2))"
        ),
    )
    baseline = revision.commit()
    required_partitions = re.compile(r"month_no=(201(1|6)(0[7-9]|1.)|201(2|7)0[1-7])")
    assert (
        corrupt_files(
            warehouse,
            "fact_market_history",
            lambda path: not required_partitions.search(path),
        )
        == 64
    )
    assert all(
        corrupt_files(warehouse, table)
        for table in ("fact_cash_balances", "fact_watches", "fact_holdings")
    )

    with Path(batch_dir, "DailyMarket.txt").open("a") as quotes_file:
        quotes_file.write("I|2|2012-07-08|AB|50.00|51.00|48.00|9\n")
    load_extracts(spark, batch_dir, warehouse.root, 2)
    read_new_rows = partial(warehouse.snapshot().read_with_replaced, unless_in=baseline)
    assert values(read_new_rows("fact_market_history"), "high_52w", by="seq_no") == [
        60,
        89,
    ]
    assert values(read_new_rows("fact_cash_balances"), "cash") == [6]
    assert values(read_new_rows("fact_watches"), "removed_date_key") == [20170708]
    assert warehouse.read("open_watches").isEmpty()


def test_unchanged_prospect_list_does_not_read_customer_files(
    spark, updated, tmp_path, tiny_tasks
):
    warehouse = copy_warehouse(updated, tmp_path)
    batch_dir = deliver(tmp_path, 3)
    Path(batch_dir, "Prospect.csv").write_text(
        Path(deliver(tmp_path, 2), "Prospect.csv").read_text()
    )
    assert corrupt_files(warehouse, "dim_customer")
    assert load_extracts(spark, batch_dir, warehouse.root, 3)
    assert_same_rows(
        warehouse.read("prospect").toArrow(), updated.read("prospect").toArrow()
    )


def test_state_tables_match_fact_tables_after_every_batch(awkward):
    for snapshot in awkward.snapshot().history():
        open_watches_df = snapshot.read("fact_watches").filter("removed_at IS NULL")
        assert_same_rows(
            snapshot.read("open_watches").toArrow(), open_watches_df.toArrow()
        )
        stored_df = snapshot.read("latest_balances")
        linked_df = snapshot.read("fact_cash_balances").dropna(subset="account_version")
        latest_df = get_latest_per_key(
            linked_df, ["account_id", "account_version"], ["batch_no", "balance_date"]
        )
        assert_same_rows(
            stored_df.toArrow(), latest_df.select(stored_df.columns).toArrow()
        )


def test_load_options_select_alternative_business_rules(spark, tmp_path):
    options = LoadOptions(
        balance_per_version=False,
        holdings_priced_by="current_trade_id",
        earnings_by="company_id",
    )
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    load_batches(
        warehouse,
        [
            ExtractFolder(spark, deliver(tmp_path, batch_no), batch_no)
            for batch_no in (1, 2)
        ],
        options,
    )
    assert values(warehouse.read("fact_cash_balances"), "cash", by="balance_date") == [
        100,
        70,
        75,
        76,
    ]
    assert values(warehouse.read("fact_holdings"), "current_price", by="batch_no") == [
        10,
        11,
    ]
