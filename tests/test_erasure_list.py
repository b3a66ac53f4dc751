"""Tests that the erasure list is stored in few directories, since every erasure step reads it."""

from __future__ import annotations

from tallyhouse.plans.erasure import ERASURES, erase_customers
from tests.helpers import copy_warehouse, values


def test_customers_and_identities_are_recorded_in_single_write(
    spark, updated, tmp_path
):
    warehouse = copy_warehouse(updated, tmp_path)
    customers = warehouse.read("dim_customer").select("customer_id").distinct()
    erasure = erase_customers(warehouse, customers)

    first_write_df = spark.read.parquet(
        f"{warehouse.root}/{warehouse.snapshot().tables()[ERASURES].folders[0]}"
    )
    assert {
        subject.startswith("customer ") for subject in values(first_write_df, "subject")
    } == {True, False}
    assert values(erasure.receipts, "customer_id") == values(customers, "customer_id")
