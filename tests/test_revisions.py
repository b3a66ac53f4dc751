"""Tests for sequences of reloads, erasures and repairs, and for syncing them to a database. All personal data is synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet
import pytest
from tallyhouse.plans.erasure import get_inactive_customers, erase_customers
from tallyhouse.plans.loading import load_extracts
from tallyhouse.storage.store import TableStore
from tests.extract_files import BATCHES, deliver
from tests.helpers import copy_warehouse, values

ERASED_VALUES = {
    "Ode",
    "ODE",
    "T1",
    "1 Elm Way",
    "al@mail.example",
    "+1 (415) 5550100",
    "A",
    "C_ID = 1, C_TIER = 7",
}


def deliver_payment_batch(
    landing_dir: Path, batch_no: int, amount: int, **extra_files: str
) -> str:
    """Write the batch's extract files with a single payment to account 10 and return the batch directory."""
    batch_dir = deliver(landing_dir, batch_no)
    files = {
        "CashTransaction": f"I|1|10|2017-07-0{6 + batch_no} 10:00:00|{amount}|x\n",
        **extra_files,
    }
    for name, text in files.items():
        Path(batch_dir, f"{name}.txt").write_text(text)
    return batch_dir


def read_balances(warehouse: TableStore) -> list:
    return values(warehouse.read("fact_cash_balances"), "cash", by="balance_date")


def read_raw_values(warehouse: TableStore) -> set:
    tables = (
        pyarrow.parquet.ParquetFile(file).read()
        for file in Path(warehouse.root).rglob("*.parquet")
    )
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


def erase_departed_customers(warehouse: TableStore) -> None:
    for superseded_dir in erase_customers(
        warehouse, get_inactive_customers(warehouse.snapshot())
    ).superseded:
        shutil.rmtree(superseded_dir)


@pytest.fixture(scope="module")
def final(spark, updated, tmp_path_factory) -> TableStore:
    """Return the warehouse after batch 3, which also adds a watch on a symbol missing from the dimensions."""
    base_dir = tmp_path_factory.mktemp("final")
    warehouse = copy_warehouse(updated, base_dir)
    load_extracts(
        spark,
        deliver_payment_batch(
            base_dir, 3, 10, WatchHistory="I|1|1|ZZ|2017-07-09 10:00:00|ACTV\n"
        ),
        warehouse.root,
        3,
    )
    return warehouse


@pytest.fixture
def warehouse(final, tmp_path) -> TableStore:
    return copy_warehouse(final, tmp_path)


def test_erased_person_is_suppressed_from_later_prospects_but_can_return_as_customer(
    spark, updated, tmp_path
):
    warehouse = copy_warehouse(updated, tmp_path)
    erase_departed_customers(warehouse)
    batch_dir = deliver_payment_batch(
        tmp_path, 3, 1, Customer=BATCHES[2]["Customer.txt"][0].replace("INAC", "ACTV")
    )
    prospect_lines = BATCHES[2]["Prospect.csv"]
    Path(batch_dir, "Prospect.csv").write_text(
        "\n".join([*prospect_lines, f"X{prospect_lines[0]}", f"Y{prospect_lines[1]}"])
    )
    load_extracts(spark, batch_dir, warehouse.root, 3)
    assert values(warehouse.read("prospect"), "agency_id") == ["B", "C", "D", "YB"]
    assert values(warehouse.read("dim_customer"), "last_name", by="version") == [
        None,
        None,
        None,
        "Ode",
    ]
