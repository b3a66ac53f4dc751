"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a version becomes visible only when its commit record, the
list of folders that make up each table, has been created. Nothing is overwritten or deleted, so
readers never see a partial batch and a failed attempt can be retried safely. Upserts are
merge-on-read: they store only the changed rows, and reads filter out the superseded ones.

Each record also references the record of the previous batch. A version that restates several
batches stages a record for each of them, and publishes them all by committing the last.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.layout import to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.storage.arrangement import ISOLATION_FLAG_COLUMN, StorageLayout
from tallyhouse.storage.files import Location

# Above these folder counts a table's newest folders are compacted, which bounds the cost of reading it.
MAX_UPSERT_FOLDERS = 8
_MAX_APPEND_FOLDERS = 100
_MAX_FOLDERS_PER_READ = 16
_TOMBSTONE_COLUMN = "_removed"

# Folders use Hive-style partition names, so Spark reads them in one scan and exposes each row's write ID.
_WRITE_ID_COLUMN = "write_id"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_write_id(folder: str) -> str:
    return folder.split("/")[1].removeprefix(f"{_WRITE_ID_COLUMN}=")


@dataclass(frozen=True)
class StoredTable:
    """Table metadata, with folders listed oldest first. With a ``key``, newer rows supersede older ones."""

    schema: str
    folders: Sequence[str]
    key: Sequence[str] = ()
    arrangement: StorageLayout = StorageLayout()

    def folders_apart(self) -> list[str]:
        return [
            folder
            for folder in self.folders
            if folder.endswith(f"/{ISOLATION_FLAG_COLUMN}=true")
        ]

    def with_copies(self, replacements: Mapping[str, Sequence[str]]) -> StoredTable:
        return replace(
            self,
            folders=[
                path
                for folder in self.folders
                for path in replacements.get(folder, [folder])
            ],
        )


class Snapshot:
    """A read-only view of the tables at a given ``version`` and ``batch``.

    Most versions add the next batch, so the two numbers are equal until a version revises earlier data.
    """

    def __init__(self, store: TableStore, record: str | None):
        metadata = json.loads(store.location(record).read_text()) if record else {}
        if record and "tables" not in metadata:
            raise ValueError(
                f"{store.root} was written in an earlier format, and must be loaded anew."
            )
        self.store = store
        self.record = record
        self.version: int = metadata.get("version", 0)
        self.batch: int = metadata.get("batch", 0)
        self._content = metadata

    def tables(self) -> dict[str, StoredTable]:
        return {
            name: StoredTable(
                **table | {"arrangement": StorageLayout(**table["arrangement"])}
            )
            for name, table in self._content.get("tables", {}).items()
        }

    def notes(self) -> dict[str, object]:
        """Return the metadata values committed with the tables. Each persists until a later version overwrites it."""
        return dict(self._content.get("notes", {}))

    def previous(self) -> Snapshot:
        """Return the previous batch's snapshot, including its revisions; it is empty before the first batch."""
        return Snapshot(self.store, self._content.get("previous"))

    def history(self) -> Iterator[Snapshot]:
        """Yield this snapshot and that of each earlier batch, newest first."""
        snapshot = self
        while snapshot.batch:
            yield snapshot
            snapshot = snapshot.previous()

    def after_batch(self, batch: int) -> Snapshot:
        """Return the latest snapshot at or before ``batch``."""
        return next(
            (snapshot for snapshot in self.history() if snapshot.batch <= batch),
            Snapshot(self.store, None),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables()

    def is_readable(self, *names: str) -> bool:
        """Check that all folders of these tables still exist; the owner may have deleted unused ones."""
        tables = self.tables()
        return all(
            self.store.location(folder).exists()
            for name in names
            for folder in tables[name].folders
        )

    def read(self, name: str, row_filter: Transform = _identity) -> DataFrame:
        """Read a table. ``row_filter`` is applied before upserts are resolved, so only matching rows are shuffled.

        The filter also sees the partition columns. It must keep or drop all rows of a key together, across versions.
        """
        if name not in self:
            raise KeyError(
                f"Version {self.version} of {self.store.root} has no table {name}."
            )
        rows = self._standing_rows(name, self.tables()[name].folders, row_filter)
        return (
            rows.filter(f"{_TOMBSTONE_COLUMN} IS NOT TRUE").drop(_TOMBSTONE_COLUMN)
            if _TOMBSTONE_COLUMN in rows.columns
            else rows
        )

    def read_apart(self, name: str) -> DataFrame:
        """Read only the isolated partitions of an unkeyed table, without scanning any other files."""
        return self._standing_rows(name, self.tables()[name].folders_apart())

    def read_with_replaced(
        self, name: str, unless_in: Snapshot | None = None
    ) -> DataFrame:
        """Read all rows, including superseded ones, skipping folders shared with ``unless_in``. Requires no join."""
        shared_folders = (
            unless_in.tables()[name].folders if unless_in and name in unless_in else ()
        )
        return self._scan(
            name,
            [
                folder
                for folder in self.tables()[name].folders
                if folder not in shared_folders
            ],
        ).drop(_WRITE_ID_COLUMN)

    def read_ever_stored(self, name: str) -> DataFrame:
        """Read all rows from the table's folders across the snapshot history, skipping deleted folders."""
        return self._scan(name, self._folders_ever(name)).drop(_WRITE_ID_COLUMN)

    def next_draft(self, version: int | None = None) -> Draft:
        """Start a draft for the next batch, by default as the next version."""
        return Draft(self, version or self.version + 1, self.batch + 1, previous=self)

    def revision(self, version: int | None = None) -> Draft:
        """Start a draft that corrects this snapshot without adding a batch."""
        return Draft(self, version or self.version + 1, self.batch, self.previous())

    def _folders_ever(self, name: str) -> list[str]:
        folders = {
            folder
            for snapshot in self.history()
            if name in snapshot
            for folder in snapshot.tables()[name].folders
        }
        return [
            folder for folder in sorted(folders) if self.store.location(folder).exists()
        ]

    def _standing_rows(
        self, name: str, folders: Sequence[str], row_filter: Transform = _identity
    ) -> DataFrame:
        """Return the rows not superseded by a newer folder, using one anti join regardless of the folder count."""
        key = self.tables()[name].key
        if not key or len(folders) <= 1:
            return self._scan(name, folders, row_filter).drop(_WRITE_ID_COLUMN)
        write_order = f"array_position(array({', '.join(repr(_parse_write_id(folder)) for folder in folders)}), {_WRITE_ID_COLUMN})"
        newer_rows = self._scan(name, folders[1:], row_filter)
        newer_keys = newer_rows.selectExpr(
            f"{write_order} AS _later_turn",
            *(f"{column} AS _later_{column}" for column in key),
        )
        # Deduplicate, or a folder on both sides of the join would compare all its rows of a key with each other.
        newer_keys = newer_keys.distinct() if len(folders) > 2 else newer_keys
        join_condition = " AND ".join(
            [
                f"{write_order} < _later_turn",
                *(f"{column} = _later_{column}" for column in key),
            ]
        )
        retained_rows = self._scan(name, folders[:-1], row_filter).join(
            newer_keys, F.expr(join_condition), "left_anti"
        )
        return retained_rows.unionByName(
            self._scan(name, folders[-1:], row_filter)
        ).drop(_WRITE_ID_COLUMN)

    def _scan(
        self, name: str, folders: Sequence[str], row_filter: Transform = _identity
    ) -> DataFrame:
        table, root = self.tables()[name], self.store.root
        reader = self.store.spark.read.schema(
            f"{table.schema}, {_WRITE_ID_COLUMN} string"
        ).option("basePath", f"{root}/{name}")
        rows = reader.parquet(*(f"{root}/{folder}" for folder in folders))
        return row_filter(rows if folders else rows.limit(0)).drop(
            *table.arrangement.partitions()
        )


class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until ``commit``.

    A table keeps the ``arrangement`` of its first write. ``observe`` is applied to the rows just before they are
    written, so an observation counts each row exactly once.
    """

    def __init__(self, base: Snapshot, version: int, batch: int, previous: Snapshot):
        super().__init__(base.store, None)
        self.base = base
        self.version = version
        self.batch = batch
        self._previous = previous
        self._writes: list[tuple[str, StoredTable, Sequence[str]]] = []
        self._notes: dict[str, object] = {}
        self._copies: dict[str, Sequence[str]] = {}

    def tables(self) -> dict[str, StoredTable]:
        tables = self.base.tables()
        for name, written_table, merged in self._writes:
            retained_folders = (
                [folder for folder in tables[name].folders if folder not in merged]
                if name in tables
                else []
            )
            tables[name] = replace(
                written_table, folders=[*retained_folders, *written_table.folders]
            )
        return tables

    def notes(self) -> dict[str, object]:
        return self.base.notes() | self._notes

    def previous(self) -> Snapshot:
        return self._previous

    def note(self, name: str, value: object) -> None:
        """Set a small JSON metadata value to be committed with the tables."""
        self._notes[name] = value

    def has_changes(self) -> bool:
        """Check whether the draft has any writes, including changes to earlier snapshots."""
        return bool(self._writes)

    def append(
        self,
        name: str,
        rows: DataFrame,
        arrangement: StorageLayout = StorageLayout(),
        observe: Transform = _identity,
    ) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return self._add(name, self._write(name, rows, (), arrangement, observe))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove_where: str | None = None,
        arrangement: StorageLayout = StorageLayout(),
        observe: Transform = _identity,
    ) -> DataFrame:
        """Replace all stored rows of each key in ``rows``, and return the new rows as stored.

        Keys whose row matches ``remove_where`` are deleted with a tombstone. Key columns must not be null.
        """
        if (
            remove_where
            or name in self
            and _TOMBSTONE_COLUMN in self.tables()[name].schema.split()
        ):
            rows = rows.selectExpr(
                "*", f"{remove_where or 'false'} AS {_TOMBSTONE_COLUMN}"
            )
        return self._add(name, self._write(name, rows, key, arrangement, observe))

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and return them as stored."""
        table = self.tables()[name]
        return self._add(name, self._write(name, rows, table.key), merged=table.folders)

    def replace_apart(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the isolated partitions (see ``read_apart``) with ``rows``, leaving all other files unchanged."""
        return self._add(
            name, self._write(name, rows), merged=self.tables()[name].folders_apart()
        )

    def adopt(self, name: str, table: StoredTable) -> None:
        """Reference a table from another snapshot of the same store, without copying its data."""
        self._writes.append(
            (name, table, self.tables()[name].folders if name in self else ())
        )

    def purge(self, name: str, affected: Transform, clean: Transform) -> None:
        """Rewrite rows in this snapshot and all earlier ones, so that none of them references the old files.

        Each folder in which ``affected`` finds a row is replaced by a copy with ``clean`` applied.
        """
        folders = self._folders_ever(name)
        replacements = {}
        affected_write_ids = {
            write_id
            for (write_id,) in affected(self._scan(name, folders))
            .select(_WRITE_ID_COLUMN)
            .distinct()
            .collect()
        }

        def rewrite_folder(folder: str) -> None:
            replacements[folder] = self._write(
                name, clean(self._scan(name, [folder]).drop(_WRITE_ID_COLUMN))
            ).folders

        for chunk in batched(
            (
                folder
                for folder in folders
                if _parse_write_id(folder) in affected_write_ids
            ),
            _MAX_FOLDERS_PER_READ,
        ):
            run_concurrently(
                self.store.spark, [partial(rewrite_folder, folder) for folder in chunk]
            )
        if replacements:
            self._copies.update(replacements)
            self.adopt(name, self.tables()[name].with_copies(replacements))

    def stage(self) -> Snapshot:
        """Save the record without publishing it, so that further drafts of the same version can build on it."""
        return self._save(f"_states/{self.version:09d}-{uuid.uuid4().hex}.json")

    def commit(self) -> Snapshot:
        """Publish the version. Fails if another writer published it first."""
        if self.store.last_version() != self.version - 1:
            raise RuntimeError(
                f"Version {self.version} is not the next one of {self.store.root}."
            )
        return self._save(self.store.commit_name(self.version))

    def _save(self, record: str) -> Snapshot:
        for name, table in self.tables().items():
            if len(table.folders) > (
                MAX_UPSERT_FOLDERS if table.key else _MAX_APPEND_FOLDERS
            ):
                self._compact(name, table)
        metadata = {
            "version": self.version,
            "batch": self.batch,
            "previous": self._restated_history().record,
            "notes": self.notes(),
            "tables": {name: asdict(table) for name, table in self.tables().items()},
        }
        self.store.location(record).create_text(json.dumps(metadata, indent=1))
        self.record = record
        return Snapshot(self.store, record)

    def _restated_history(self) -> Snapshot:
        """Return the previous snapshot, first restaging it and all earlier ones if folders were purged."""
        if not self._copies:
            return self._previous
        restated = Snapshot(self.store, None)
        for snapshot in reversed(list(self._previous.history())):
            draft = Draft(snapshot, self.version, snapshot.batch, restated)
            for name, table in snapshot.tables().items():
                draft.adopt(name, table.with_copies(self._copies))
            restated = draft.stage()
        return restated

    def _compact(self, name: str, table: StoredTable) -> None:
        """Compact the newest folders into one. A large old folder is included only once their total size reaches its own."""
        sizes = [self.store.location(folder).size() for folder in table.folders]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )
        # Tombstones are needed only while older folders remain.
        rows = (
            self._standing_rows(name, table.folders[start_index:])
            if start_index
            else self.read(name)
        )
        self._add(
            name, self._write(name, rows, table.key), merged=table.folders[start_index:]
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        arrangement: StorageLayout = StorageLayout(),
        observe: Transform = _identity,
    ) -> StoredTable:
        arrangement = self.tables()[name].arrangement if name in self else arrangement
        folder = (
            f"{name}/{_WRITE_ID_COLUMN}=v{self.version:06d}-{uuid.uuid4().hex[:12]}"
        )
        output_rows = arrangement.gathered(rows)
        arrangement.writer(observe(output_rows)).parquet(f"{self.store.root}/{folder}")
        partition_folders = (
            [f"{folder}/{ISOLATION_FLAG_COLUMN}={flag}" for flag in ("false", "true")]
            if arrangement.apart
            else []
        )
        folders = [
            path for path in partition_folders if self.store.location(path).exists()
        ] or [folder]
        return StoredTable(
            to_ddl(dict(output_rows.dtypes)), folders, list(key), arrangement
        )

    def _add(
        self, name: str, written_table: StoredTable, merged: Sequence[str] = ()
    ) -> DataFrame:
        self._writes.append((name, written_table, merged))
        return self._scan(name, written_table.folders).drop(_WRITE_ID_COLUMN)


class TableStore:
    """A versioned table store under one root folder. It assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, path: str) -> Location:
        """Resolve a file or folder path relative to the root."""
        return Location(self.spark, f"{self.root}/{path}")

    @staticmethod
    def commit_name(version: int) -> str:
        return f"_commits/{version:09d}.json"

    def commit_record(self, version: int) -> Location:
        return self.location(self.commit_name(version))

    def last_version(self) -> int:
        """Return the highest committed version, or 0 if the store is empty.

        Versions have no gaps, so a binary search finds it without listing a long history.
        """
        version, step = 0, 1
        while self.commit_record(version + step).exists():
            version, step = version + step, step * 2
        while step := step // 2:
            if self.commit_record(version + step).exists():
                version += step
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, by default the latest."""
        version = self.last_version() if version is None else version
        return Snapshot(self, self.commit_name(version) if version else None)

    def after_batch(self, batch: int) -> Snapshot:
        """Return the snapshot after ``batch``, including revisions up to the latest version."""
        return self.snapshot().after_batch(batch)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def unused_folders(self, from_batch: int = 0) -> list[str]:
        """List the folders that no snapshot from ``from_batch`` onward references, so the owner can delete them.

        They are left behind by failed attempts and revisions. Folders of versions that are still being
        written are excluded.
        """
        latest = self.snapshot()
        retained_snapshots = [
            latest,
            *takewhile(lambda snapshot: snapshot.batch >= from_batch, latest.history()),
        ]
        used_folders = {
            folder
            for snapshot in retained_snapshots
            for table in snapshot.tables().values()
            for folder in table.folders
        }
        used_write_ids = {_parse_write_id(folder) for folder in used_folders}

        def list_folders(pattern: str) -> list[str]:
            paths = self.location(f"*/{_WRITE_ID_COLUMN}=v*{pattern}").matches()
            matches = (
                re.search(
                    rf"[^/]+/{_WRITE_ID_COLUMN}=v(\d+)-\w+(/{ISOLATION_FLAG_COLUMN}=\w+)?$",
                    path,
                )
                for path in paths
            )
            return [
                match[0]
                for match in matches
                if match and int(match[1]) <= latest.version
            ]

        unused_writes = [
            folder
            for folder in list_folders("")
            if _parse_write_id(folder) not in used_write_ids
        ]
        unused_partitions = [
            folder
            for folder in list_folders(f"/{ISOLATION_FLAG_COLUMN}=*")
            if _parse_write_id(folder) in used_write_ids and folder not in used_folders
        ]
        return [
            f"{self.root}/{folder}"
            for folder in sorted(unused_writes + unused_partitions)
        ]
