"""Tests for warehouse validation and repair jobs, checked against plain Python reference logic."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet

from tallyhouse.functions.people import MATCH_COLUMNS
from tallyhouse.quality.completeness import reconcile_row_counts
from tallyhouse.quality.constraints import check_constraints
from tallyhouse.quality.release import release_warehouse
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.store import TableStore
from tallyhouse.warehouse.tables import TABLES
from tests.extract_files import deliver
from tests.helpers import copy_warehouse, run_sql, values

DIMENSION_ID_COLUMNS = {
    "account": "account_id",
    "security": "symbol",
    "customer": "customer_id",
}
FACT_TABLES = (
    "dim_trade",
    "financial",
    "fact_cash_balances",
    "fact_holdings",
    "fact_market_history",
    "fact_watches",
)


def rows_of(warehouse: TableStore, table: str) -> list[dict]:
    return warehouse.read(table).toArrow().to_pylist()


def read_raw_rows(warehouse: TableStore, table: str) -> list[dict]:
    files = Path(warehouse.root, table).rglob("*.parquet")
    return [
        row
        for file in files
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
    ]


def count_rows(rows: list[dict]) -> Counter:
    return Counter(frozenset(row.items()) for row in rows)


def build_match_key(person: dict) -> str:
    return "".join(person[column] or "" for column in MATCH_COLUMNS).upper()


def test_release_quarantines_invalid_rows_and_their_dependents(
    spark, awkward, tmp_path
):
    release = TableStore(spark, str(tmp_path))
    report = release_warehouse(awkward.snapshot(1), release).collect()
    dimensions = [
        f"dim_{name}"
        for name in ("broker", "company", "security", "customer", "account")
    ]
    assert (
        check_constraints({name: release.read(name) for name in dimensions})
        .filter("violations > 0")
        .isEmpty()
    )

    quarantined = {
        name: rows_of(release, f"quarantined_{name}")
        for name in (*dimensions, *FACT_TABLES)
    }
    rejected_keys = {
        (TABLES[name].key[0], row[TABLES[name].key[0]]): name
        for name in dimensions
        for row in quarantined[name]
    }
    reference_counts = Counter()
    for name, quarantined_rows in quarantined.items():
        valid_rows = rows_of(release, name)
        assert (
            len(valid_rows) + len(quarantined_rows)
            == awkward.snapshot(1).read(name).count()
        )
        assert not any(
            field in rejected_keys for row in valid_rows for field in row.items()
        )
        for row in quarantined_rows:
            parents = {
                rejected_keys[field] for field in row.items() if field in rejected_keys
            } - {name}
            assert parents == set(
                filter(None, row["rejected_parents"].split(","))
            ) and (parents or row["broken_columns"])
            reference_counts.update(parents if name in FACT_TABLES else ())
    assert len(report) == len(rejected_keys) and any(
        row.parent_rejected for row in report
    )
    assert all(
        reference_counts[name]
        == sum(row.held_rows for row in report if row.table_name == name)
        for name in dimensions
    )
    assert all(
        row.broken_columns.split(",") == sorted(set(row.broken_columns.split(",")))
        for row in report
    )

    loaded_tables = awkward.snapshot(1).tables()
    released_tables = release.snapshot().tables()
    assert all(
        released_tables[name].arrangement == loaded_tables[name].arrangement
        for name in TABLES
    )
    expected_partitions = {
        f"month_no={row['quote_date']:%Y%m}"
        for row in rows_of(release, "fact_market_history")
    }
    assert {
        file.parent.name
        for file in Path(release.root, "fact_market_history").rglob("*.parquet")
    } == expected_partitions


def test_reconciliation_accounts_for_all_source_rows_and_detects_data_loss(
    spark, awkward, awkward_dir, tmp_path
):
    feeds = StagedFeeds(spark, awkward_dir)
    totals = defaultdict(Counter)
    for row in reconcile_row_counts(feeds, awkward).toArrow().to_pylist():
        assert row["lost"] == 0
        totals[row.pop("source")].update(row)
    target_tables = {
        "trades": "dim_trade",
        "prospects": "prospect",
        "cash_transactions": "fact_cash_balances",
    }
    assert all(
        totals[source]["inserted"] == awkward.read(table).count()
        for source, table in target_tables.items()
    )
    closing_events_sql = """SELECT count(*) AS n FROM watch_history WHERE seq_no IN (
        SELECT first(c.seq_no ORDER BY c.batch_no, c.w_dts, c.seq_no)
        FROM watch_history w JOIN watch_history c USING (w_c_id, w_s_symb)
        WHERE w.w_action = 'ACTV' AND c.w_action = 'CNCL' AND c.batch_no >= w.batch_no
          AND (c.w_dts, c.seq_no) > (w.w_dts, w.seq_no) GROUP BY w.seq_no)"""
    assert run_sql(closing_events_sql, awkward_dir)["n"].to_pylist() == [
        totals["watch_history"]["merged"]
    ]

    incomplete_warehouse = copy_warehouse(awkward, tmp_path)
    revision = incomplete_warehouse.snapshot().revision()
    revision.rewrite(
        "fact_holdings", revision.read("fact_holdings").filter("batch_no <> 2")
    )
    revision.rewrite("dim_trade", revision.read("dim_trade").filter("batch_no <> 1"))
    revision.commit()
    discrepancies_df = reconcile_row_counts(feeds, incomplete_warehouse).filter(
        "lost <> 0"
    )
    assert values(discrepancies_df, "source", "batch_no") == [
        ("holding_history", 2),
        ("trades", 1),
    ]
    assert values(discrepancies_df, "lost = received", by="source") == [True, False]
