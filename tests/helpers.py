"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime
import io
import os
import shutil
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import Layout, parse_layout
from tallyhouse.operators.scan import HOT_KEY_SETTING
from tallyhouse.operators.sizing import SMALL_INPUT_SETTING
from tallyhouse.session import with_settings
from tallyhouse.sources.staged import STAGED_TABLES
from tallyhouse.storage.store import TableStore

# Treat every input as large and lower the hot-key threshold to 12 rows to exercise the large-data code paths.
SMALL_TASK_SETTINGS = {SMALL_INPUT_SETTING: "0", HOT_KEY_SETTING: "12"}

parse_date = datetime.date.fromisoformat
moment = datetime.datetime.fromisoformat


def make_arrow_table(schema: Layout, rows: Iterable[tuple | dict]) -> pyarrow.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns default to null."""
    duckdb_types = {
        name: data_type.translate(str.maketrans("<>:", "() ")).removesuffix("_ntz")
        for name, data_type in schema.items()
    }
    typed_nulls = ", ".join(
        f'NULL::{data_type} AS "{name}"' for name, data_type in duckdb_types.items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(
        records, pyarrow.table(duckdb.sql(f"SELECT {typed_nulls}")).schema
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a schema string or the name of a staged table."""
    return spark.createDataFrame(
        make_arrow_table(STAGED_TABLES.get(schema) or parse_layout(schema), rows)
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect the columns as tuples, or as scalars for a single column.

    Rows are sorted by the comma-separated column list ``by``, which defaults to the selected columns.
    """
    rows = (
        df.orderBy(*(by.split(", ") if by else columns)).selectExpr(*columns).collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def backdate_file(path: str | os.PathLike, days: int) -> None:
    """Backdate a file's access and modification times to simulate a rename or a timestamp-preserving copy."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def copy_warehouse(warehouse: TableStore, target_dir: os.PathLike) -> TableStore:
    return TableStore(
        warehouse.spark,
        shutil.copytree(warehouse.root, os.path.join(target_dir, "warehouse")),
    )


def corrupt_files(
    store: TableStore, table: str, path_filter: Callable[[str], bool] = bool
) -> int:
    """Corrupt the table's files that match ``path_filter`` to verify that a job never reads them. Return the count."""
    files = [
        file
        for file in Path(store.root, table).rglob("*.parquet")
        if path_filter(str(file))
    ]
    for file in files:
        file.write_text("spoiled on purpose")
    return len(files)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its file scans."""
    with with_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    java_leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = (java_leaves.apply(i) for i in range(java_leaves.size()))
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in leaves
        if node.nodeName().startswith("Scan")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as an untruncated string."""
    explain_settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with with_settings(df.sparkSession, explain_settings), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB query against a directory of staged tables."""
    with duckdb.connect() as connection:
        for table_name in STAGED_TABLES:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pyarrow.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same rows as the reference SQL, including duplicates, in any order.

    The SQL may omit only surrogate keys and ``message_time``.
    """
    expected = run_sql(sql, data_dir)
    actual = result.toArrow()
    for column in set(actual.column_names) - set(expected.column_names):
        assert actual[column].null_count == 0
        assert (
            column == "message_time"
            or column.startswith("sk_")
            and len(actual[column].unique()) == len(actual)
        )
    assert_same_rows(actual.select(expected.column_names), expected)


def compare_queries_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    get_reference_sql: Callable[[str], str],
    data_dir: str,
) -> dict[str, Future[DataFrame]]:
    """Compare the queries named by a class's selected tests with their reference SQL, using a thread pool.

    Each future returns the query's result or re-raises the exception from the comparison.
    """

    def compare_query(name: str) -> DataFrame:
        result = queries[name](spark, data_dir)
        assert_matches_sql(result, get_reference_sql(name), data_dir)
        return result

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


def assert_same_rows(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not extra and not missing
    ), f"{expected.column_names}\nsurplus: {extra}\nmissing: {missing}"


def _count_rows(table: pyarrow.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(f"{cell:.9g}" if isinstance(cell, float) else cell for cell in row)
        for row in zip(*columns)
    )
