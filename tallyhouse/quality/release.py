"""Publish the warehouse rows that pass validation and quarantine the rest."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future, wait
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.quality.constraints import CONSTRAINTS
from tallyhouse.session import (
    CODEGEN_SETTINGS,
    run_concurrently,
    start_in_background,
    with_default_settings,
)
from tallyhouse.storage.store import Snapshot, TableStore
from tallyhouse.warehouse.tables import TABLES

# Dimensions to validate, mapped to their natural key. Child dimensions reference parent dimensions.
_PARENT_DIMENSIONS = {
    "dim_broker": "broker_id",
    "dim_company": "company_id",
    "dim_customer": "customer_id",
}
_CHILD_DIMENSIONS = {"dim_security": "symbol", "dim_account": "account_id"}
_VALIDATED_DIMENSIONS = _PARENT_DIMENSIONS | _CHILD_DIMENSIONS
_DEPENDENT_TABLES = (
    "dim_trade",
    "financial",
    "fact_cash_balances",
    "fact_holdings",
    "fact_market_history",
    "fact_watches",
)


def release_warehouse(snapshot: Snapshot, target_store: TableStore) -> DataFrame:
    """Write all tables to the empty ``target_store``, quarantining invalid rows and the rows that depend on them.

    A broker, company, security, customer or account version is rejected if it violates one of its
    ``CONSTRAINTS`` or references a rejected version. A fact that references a rejected version is also excluded.
    Both are written to ``quarantined_<table>``, with their ``rejected_parents`` and any ``broken_columns``.
    The released tables keep the source partitioning and sort order, so data skipping is equally effective.

    Returns one row per rejected version, with its rejection reasons and the number of ``held_rows`` referencing it.
    """
    if target_store.last_version():
        raise FileExistsError(f"{target_store.root} holds a release already.")
    spark, draft, quarantined = (
        target_store.spark,
        target_store.snapshot().next_draft(),
        {},
    )
    write_futures: list[Future[DataFrame]] = []

    def submit_write(name: str, df: DataFrame) -> None:
        write = partial(draft.append, name, df, snapshot.tables()[name].arrangement)
        write_futures.append(start_in_background(spark, write))

    def validate_and_write(name: str) -> DataFrame:
        """Write valid rows in the background, since dependent tables only need the returned quarantined rows."""
        valid_df, invalid_df = _split_valid_and_invalid(name, snapshot, quarantined)
        submit_write(name, valid_df)
        return draft.append(f"quarantined_{name}", invalid_df)

    with with_default_settings(spark, CODEGEN_SETTINGS):
        try:
            for name in TABLES:
                if name not in (*_VALIDATED_DIMENSIONS, *_DEPENDENT_TABLES):
                    submit_write(name, snapshot.read(name))
            for table_names in (
                _PARENT_DIMENSIONS,
                _CHILD_DIMENSIONS,
                _DEPENDENT_TABLES,
            ):
                jobs = [partial(validate_and_write, name) for name in table_names]
                quarantined |= dict(
                    zip(table_names, run_concurrently(spark, jobs), strict=True)
                )
        finally:
            wait(write_futures)
    for future in write_futures:
        future.result()
    draft.commit()
    return union_all(
        _build_quarantine_report(name, quarantined) for name in _VALIDATED_DIMENSIONS
    )


def _get_key_column(dimension: str) -> str:
    return TABLES[dimension].key[0]


def _split_valid_and_invalid(
    name: str, snapshot: Snapshot, quarantined: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows and invalid rows annotated with their rejection reasons."""
    parents = [
        parent
        for parent in _VALIDATED_DIMENSIONS
        if _get_key_column(parent) in TABLES[name].internal
    ]
    joined_df = source_df = snapshot.read(name)
    for parent in parents:
        rejected_keys = project(
            quarantined[parent], _get_key_column(parent), **{parent: f"'{parent}'"}
        )
        joined_df = joined_df.join(
            broadcast_if_small(rejected_keys), _get_key_column(parent), "left"
        )
    rules = sorted(CONSTRAINTS[name]) if name in _VALIDATED_DIMENSIONS else []
    violation_exprs = ", ".join(
        f"if({rule.broken_when}, '{rule.column}', NULL)" for rule in rules
    )
    parent_checks = (f"{parent} IS NULL" for parent in parents)
    flagged_df = project(
        joined_df,
        *source_df.columns,
        broken_columns=f"array_join(array_distinct(array({violation_exprs})), ',')",
        rejected_parents=f"array_join(array({', '.join(parents)}), ',')",
        _is_sound=" AND ".join(
            [
                *(f"({rule.broken_when}) IS NOT TRUE" for rule in rules),
                *parent_checks,
                "true",
            ]
        ),
    )
    return flagged_df.filter("_is_sound").select(source_df.columns), flagged_df.filter(
        "NOT _is_sound"
    ).drop("_is_sound")


def _build_quarantine_report(
    dimension: str, quarantined: Mapping[str, DataFrame]
) -> DataFrame:
    key = _get_key_column(dimension)
    rejected_df = quarantined[dimension]
    dependent_keys = union_all(
        quarantined[name].select(key)
        for name in _DEPENDENT_TABLES
        if key in TABLES[name].internal
    )
    versions = (
        rejected_df
        if "version" in rejected_df.columns
        else with_columns(rejected_df, version="1")
    )
    return versions.join(
        aggregate(dependent_keys, [key], held_rows="count(*)"), key, "left"
    ).selectExpr(
        f"'{dimension}' AS table_name",
        f"string({_VALIDATED_DIMENSIONS[dimension]}) AS member",
        "version",
        "broken_columns",
        "rejected_parents <> '' AS parent_rejected",
        "coalesce(held_rows, 0) AS held_rows",
    )
