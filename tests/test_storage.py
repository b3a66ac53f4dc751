"""Tests for the table store, scratch storage and the JDBC sink."""

from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tallyhouse.layout import parse_layout
from tallyhouse.session import run_concurrently
from tallyhouse.storage.database import DatabaseTable, get_default_database_url
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import (
    materialize_and_count,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.storage.store import MAX_UPSERT_FOLDERS, TableStore
from tests.helpers import make_df, values


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def _upsert(store: TableStore, *rows: tuple) -> None:
    draft = store.snapshot().next_draft()
    draft.upsert(
        "t",
        make_df(store.spark, "k int, v string", rows),
        ["k"],
        remove_where="v = 'gone'",
    )
    draft.commit()


def test_upsert_replaces_all_rows_for_key_and_retains_old_versions(store):
    _upsert(store, (1, "a"), (1, "a"), (2, "b"), (3, "c"))
    _upsert(store, (1, None), (2, "gone"))
    _upsert(store, (2, "back"), (2, "back"))
    assert values(store.snapshot(1).read("t"), "k", "v") == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert values(store.snapshot(2).read("t"), "k", "v") == [(1, None), (3, "c")]
    assert values(store.read("t"), "k", "v") == [
        (1, None),
        (2, "back"),
        (2, "back"),
        (3, "c"),
    ]


def test_small_upserts_are_compacted_without_rewriting_large_base(store):
    _upsert(store, *((-key, "base") for key in range(1, 9001)))
    (base_folder,) = store.snapshot().tables()["t"].folders
    for version in range(2, MAX_UPSERT_FOLDERS + 3):
        _upsert(store, (0, f"v{version}"), (-version, "gone"))
        assert store.last_version() == version
    folders = store.snapshot().tables()["t"].folders
    assert len(folders) <= MAX_UPSERT_FOLDERS and folders[0] == base_folder
    assert values(store.read("t").filter(f"k >= {-version}"), "k", "v") == [
        (-1, "base"),
        (0, f"v{version}"),
    ]


def test_only_one_of_two_concurrent_drafts_can_commit(store, spark):
    conflicting_draft = store.snapshot().next_draft()
    committed_draft = store.snapshot().next_draft()
    conflicting_draft.append("t", spark.range(5))
    assert "t" not in store.snapshot() and not store.unused_folders()
    committed_draft.append("t", spark.range(1))
    committed_draft.commit()
    with pytest.raises(RuntimeError):
        conflicting_draft.commit()
    assert values(store.read("t"), "id") == [0]
    assert store.unused_folders() == [
        f"{store.root}/{folder}" for folder in conflicting_draft.tables()["t"].folders
    ]


def test_full_compaction_drops_deleted_keys(store):
    for version in range(MAX_UPSERT_FOLDERS + 1):
        _upsert(store, (version, "here"), (version - 1, "gone"))
    assert values(store.snapshot().read_with_replaced("t"), "k") == [version]
    _upsert(store, (version, "gone"))
    assert store.read("t").isEmpty()


def test_staged_batches_are_committed_atomically_with_metadata(store, spark):
    _upsert(store, (1, "a"))
    snapshot = store.snapshot()
    for batch_no in (2, 3):
        draft = snapshot.next_draft(version=2)
        draft.append("u", spark.range(batch_no))
        draft.note(f"batch {batch_no}", {"sound": True})
        snapshot = draft.stage()
    assert (store.snapshot().batch, store.unused_folders()) == (1, [])
    snapshot.revision(version=2).commit()
    assert [(entry.version, entry.batch) for entry in store.snapshot().history()] == [
        (2, 3),
        (2, 2),
        (1, 1),
    ]
    assert (store.after_batch(2).read("u").count(), store.after_batch(2).notes()) == (
        2,
        {"batch 2": {"sound": True}},
    )


def test_purge_rewrites_only_affected_folders_and_applies_to_earlier_snapshots(store):
    for rows in ([(1, "secret"), (2, "b")], [(1, "a")], [(3, "c")]):
        _upsert(store, *rows)
    affected_folder, *other_folders = store.snapshot().tables()["t"].folders
    draft = store.snapshot().revision()
    draft.purge(
        "t",
        lambda df: df.filter("v = 'secret'"),
        lambda df: df.replace("secret", "blank"),
    )
    assert draft.commit().tables()["t"].folders[
        1:
    ] == other_folders and store.unused_folders() == [f"{store.root}/{affected_folder}"]
    assert [values(store.after_batch(batch).read("t"), "v") for batch in (1, 3)] == [
        ["b", "blank"],
        ["a", "b", "c"],
    ]


def test_scratch_folder_is_created_under_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "test")]),
        ]
    assert [
        Location(spark, folder).exists() for folder in (outer_folder, *scoped_folders)
    ] == [True, False, False]


def test_materialize_and_count_returns_matching_row_count(spark):
    assert materialize_and_count(spark.range(10), "id > 6")[1] == 3
    assert materialize_and_count(spark.range(10).filter("false"))[1] == 0


COLUMNS = "id bigint, name string, amount decimal(10,2), flag boolean, batch_no int"
ROWS = [
    (-5, None, None, None, 1),
    (1, " Zoë 𝔘 ", Decimal("-0.01"), True, 1),
    (2**62 + 1, "", Decimal("99999999.99"), False, 1),
]


def _table(spark, key=(), **kwargs) -> DatabaseTable:
    return DatabaseTable(
        spark,
        get_default_database_url(spark),
        "things",
        parse_layout(COLUMNS),
        key,
        **kwargs,
    )


def test_publish_by_key_writes_only_changed_rows(spark):
    table = _table(spark, ["id"])
    assert [table.publish(make_df(spark, COLUMNS, ROWS)) for _ in range(2)] == [3, 0]
    updated_rows = [(-5, "set", None, None, 2), *ROWS[1:]]
    assert table.publish(make_df(spark, COLUMNS, updated_rows)) == 1
    assert values(table.read(), *table.columns) == updated_rows
    assert table.publish(make_df(spark, COLUMNS, [*updated_rows[1:], ROWS[2]])) == 3
    assert values(table.read(), *table.columns) == [*updated_rows[1:], ROWS[2]]


def test_publish_preserves_source_duplicates_and_deduplicates_task_retries(
    spark, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode=None, properties=None):
        for _ in range(2 if mode == "append" else 1):
            original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table, rows = _table(spark), [ROWS[0], *ROWS]
    next_batch_row = (2**63 - 1, "later", None, None, 2)
    assert [
        table.publish(make_df(spark, COLUMNS, source_rows))
        for source_rows in (rows, [*rows, next_batch_row])
    ] == [4, 1]
    assert values(table.read(), *table.columns) == [*rows, next_batch_row]


def test_publish_raises_instead_of_truncating_strings(spark):
    with pytest.raises(PySparkException, match="longer than 3"):
        _table(spark, text_length=3).publish(make_df(spark, COLUMNS, ROWS))


def test_unreachable_database_is_not_treated_as_empty(spark):
    with pytest.raises(Py4JJavaError):
        DatabaseTable(
            spark, "jdbc:nowhere:", "things", parse_layout(COLUMNS)
        ).published_version()
