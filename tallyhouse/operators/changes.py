"""Change detection between two snapshots of the same records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    struct_expr,
    union_all,
)


def classify_against_previous(
    df: DataFrame, previous_col: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Compare each row with its previous state, held in the struct column ``previous_col``.

    Adds ``change_class`` (new, changed or unchanged) and ``changed_columns``, the names of the
    differing columns in alphabetical order. Comparisons are null-safe.
    """
    diff_exprs = ", ".join(
        f"if({column} <=> {previous_col}.{column}, NULL, '{column}')"
        for column in sorted(compare_columns)
    )
    with_changes = with_columns(
        df,
        changed_columns=f"if({previous_col} IS NULL, '', concat_ws(',', {diff_exprs}))",
    )
    change_class = f"if({previous_col} IS NULL, 'new', if(changed_columns = '', 'unchanged', 'changed'))"
    return with_columns(with_changes, change_class=change_class).drop(previous_col)


def classify_changes(
    incoming: DataFrame, stored: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Classify each incoming row against the stored row with the same key, using ``classify_against_previous``."""
    joined = incoming.join(
        project(stored, key, _stored=struct_expr(compare_columns)), key, "left"
    )
    return classify_against_previous(joined, "_stored", compare_columns)


def compare_row_counts(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct combination of ``columns`` as ``old_copies`` and ``new_copies``. Nulls compare as equal."""
    combined = union_all(
        [project(old, *columns, _old="true"), project(new, *columns, _new="true")]
    )
    return aggregate(
        combined, columns, old_copies="count(_old)", new_copies="count(_new)"
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key whose rows differ in count or in any value.

    ``operation`` is insert for a new key, delete for a removed key, and otherwise update. For updates, ``changed_columns``
    is in alphabetical order. If a key has several distinct rows, the minimum row on each side is compared.
    """
    value_columns = sorted(
        column for column in new.columns if column not in key_columns
    )
    key_summary = aggregate(
        compare_row_counts(old, new, new.columns),
        key_columns,
        differs="bool_or(old_copies <> new_copies)",
        _old=f"min({struct_expr(value_columns)}) FILTER (WHERE old_copies > 0)",
        _new=f"min({struct_expr(value_columns)}) FILTER (WHERE new_copies > 0)",
    )
    diff_exprs = "".join(
        f", if(_old.{column} <=> _new.{column}, NULL, '{column}')"
        for column in value_columns
    )
    return project(
        key_summary.filter("differs"),
        *key_columns,
        operation="CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END",
        changed_columns=f"if(_old IS NULL OR _new IS NULL, '', concat_ws(','{diff_exprs}))",
    )
