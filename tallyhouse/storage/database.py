"""Idempotent publishing of tables to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import RLock
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layout import Layout, to_ddl
from tallyhouse.operators.changes import diff_by_key
from tallyhouse.operators.relational import (
    conform_to_schema,
    with_columns,
    project,
    struct_expr,
    union_all,
)
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.keyed_reads import scan_condition
from tallyhouse.storage.scratch import (
    ROW_POSITION_HASH,
    materialize_and_count,
    is_local_mode,
    create_scratch_folder,
)

DATABASE_URL_SETTING = "spark.tallyhouse.database.url"
_DIGEST_COLUMN = "row_digest"

# Some databases deadlock on their catalog when tables are created and looked up concurrently.
_STATEMENT_LOCK = RLock()


def get_default_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new temporary embedded Derby database in local mode.

    The embedded database needs no server, but it does not outlive the application and is not visible to
    executors in other processes.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that every executor can reach."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scratch_uri = urlparse(create_scratch_folder(spark, "database"))
    return f"jdbc:derby:{'' if scratch_uri.scheme in ('', 'file') else 'memory:'}{scratch_uri.path}/warehouse;create=true"


class WriteResult(NamedTuple):
    changes: DataFrame  # the ``diff_by_key`` result that was applied
    count: int  # number of rows and deleted keys sent to the database


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the schema ``columns`` and a ``key`` that need not be unique.

    If there is no key, an extra column holding a hash of the whole row is used as the key.
    ``text_length`` is the VARCHAR length and must be at least 24; longer values fail the write.
    ``connections`` limits the number of concurrent JDBC tasks, and ``properties`` holds standard
    JDBC connection properties, such as the user and password.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    columns: Layout
    key: Sequence[str] = ()
    text_length: int = 500
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Sync the table to ``df`` by diffing the two, and return the number of rows and deletions sent."""
        return self.apply(None, df, version).count

    def apply(
        self, old_df: DataFrame | None, new_df: DataFrame, version: int | None = None
    ) -> WriteResult:
        """Upsert or delete the rows of each key that differs between ``old_df`` and ``new_df``.

        If ``old_df`` is None, it is read from the database. Tasks write to a staging table, then a single
        transaction merges its distinct rows into the target and records ``version``. Task retries therefore
        create no duplicates, and readers never see a partial write.
        """
        is_new_table = self._create()
        new_df = self._identified(new_df)
        version_statements = [f"DELETE FROM {self._ledger}"]
        version_statements += (
            []
            if version is None
            else [f"INSERT INTO {self._ledger} VALUES ({version:d})"]
        )
        if is_new_table:
            changes_df = diff_by_key(new_df.limit(0), new_df, self._identity)
            pending_df = with_columns(new_df, is_deletion="0")
        else:
            old_df = self._identified(self.read() if old_df is None else old_df)
            changes_df, count = materialize_and_count(
                diff_by_key(old_df, new_df, self._identity)
            )
            if not count:
                self._execute(*version_statements)
                return WriteResult(changes_df, 0)
            deletes_df = project(
                changes_df.filter("operation = 'delete'"),
                *self._identity,
                is_deletion="1",
            )
            pending_df = union_all(
                [
                    with_columns(
                        new_df.join(changes_df, self._identity, "left_semi"),
                        is_deletion="0",
                    ),
                    deletes_df,
                ]
            )
        pending_df, count = materialize_and_count(
            pending_df.selectExpr(*map(self._fitting, pending_df.columns))
        )
        self._merge(pending_df, count, not is_new_table, version_statements)
        return WriteResult(changes_df, count)

    def nothing_sent(self) -> WriteResult:
        """Return the empty result that ``apply`` produces when there are no changes."""
        empty_df = self._identified(
            with_columns(
                self.spark.range(1).limit(0), **dict.fromkeys(self.columns, "NULL")
            )
        )
        return WriteResult(diff_by_key(empty_df, empty_df, self._identity), 0)

    def published_version(self) -> int:
        """Return the version recorded by the last publish, or 0 if there is none."""
        if not (self._exists(self.name) and self._exists(self._ledger)):
            return 0
        return self._numbers(f"SELECT max(published) FROM {self._ledger}")[0]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first integer column.

        If ``keys_df`` is given and the first key column is an integer, range predicates covering those keys
        are pushed down to the database. The result may still include rows for other keys.
        """
        options = {
            "fetchsize": "10000",
            "customSchema": to_ddl(self.columns),
            **self.properties,
        }
        if partition_col := next(
            (
                name
                for name, dtype in self.columns.items()
                if dtype in ("bigint", "int")
            ),
            None,
        ):
            lower_bound, upper_bound = self._numbers(
                f"SELECT min({partition_col}), max({partition_col}) FROM {self.name}"
            )
            options |= {
                "partitionColumn": partition_col,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(self.connections),
            }
        df = self.spark.read.jdbc(self.url, self.name, properties=options)
        if keys_df is not None and self.columns[self.key[0]] != "string":
            df = df.filter(scan_condition(StorageLayout(self.key), keys_df)[0])
        return conform_to_schema(df, self.columns)

    def _create(self) -> bool:
        """Create the target and version tables if missing, and return whether the target table was created."""
        if not self._exists(self._ledger):
            self._execute(f"CREATE TABLE {self._ledger} (published BIGINT)")
        if is_new_table := not self._exists(self.name):
            create_sql = f"CREATE TABLE {self.name} ({self._declared})"
            self._execute(
                f"DELETE FROM {self._ledger}", create_sql, self._key_index(self.name)
            )
        return is_new_table

    def _identified(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.columns)
        hash_inputs = (
            f"unix_micros({name})" if dtype == "timestamp" else name
            for name, dtype in self.columns.items()
        )
        return (
            df
            if self.key
            else with_columns(
                df, **{_DIGEST_COLUMN: f"md5(to_json({struct_expr(hash_inputs)}))"}
            )
        )

    def _merge(
        self,
        df: DataFrame,
        expected_count: int,
        delete_existing: bool,
        extra_statements: Sequence[str],
    ) -> None:
        # Spark binds null strings as CLOB, which some databases reject for VARCHAR, so stage a sentinel instead.
        sentinel = uuid.uuid4().hex[:24]
        staging_table = f"{self.name}_{sentinel}"
        string_cols = [
            column for column, dtype in self.columns.items() if dtype == "string"
        ]
        # The row's position in the materialized files distinguishes real duplicates from those caused by task retries.
        with_row_id_df = project(df, "*", row_place=ROW_POSITION_HASH)
        staged_df = with_columns(
            with_row_id_df,
            **{column: f"coalesce({column}, '{sentinel}')" for column in string_cols},
        )

        columns = list(dict.fromkeys([*self.columns, *self._identity]))
        select_list = ", ".join(
            f"NULLIF({column}, '{sentinel}')" if column in string_cols else column
            for column in columns
        )
        join_condition = " AND ".join(
            f"{staging_table}.{column} = {self.name}.{column}"
            for column in self._identity
        )
        delete_sql = f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"

        self._execute(
            f"CREATE TABLE {staging_table} (row_place BIGINT, is_deletion INTEGER, {self._declared})"
        )
        try:
            options = {
                "numPartitions": str(self.connections),
                "batchsize": "10000",
                **self.properties,
            }
            staged_df.write.jdbc(
                self.url, staging_table, mode="append", properties=options
            )
            was_retried = self._numbers(f"SELECT count(*) FROM {staging_table}") != [
                expected_count
            ]
            source = (
                f"(SELECT DISTINCT * FROM {staging_table}) once"
                if was_retried
                else staging_table
            )
            insert_sql = f"INSERT INTO {self.name} ({', '.join(columns)}) SELECT {select_list} FROM {source}"
            insert_sql += " WHERE is_deletion = 0"
            self._execute(
                *extra_statements,
                *(
                    [self._key_index(staging_table), delete_sql]
                    if delete_existing
                    else []
                ),
                insert_sql,
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    @property
    def _ledger(self) -> str:
        return f"{self.name}_version"

    @property
    def _declared(self) -> str:
        type_overrides = {
            "string": f"VARCHAR({self.text_length})",
            "int": "INTEGER",
            "timestamp_ntz": "TIMESTAMP",
        }
        column_defs = [
            f"{column} {type_overrides.get(dtype, dtype.upper())}"
            for column, dtype in self.columns.items()
        ]
        return ", ".join(
            column_defs if self.key else [*column_defs, f"{_DIGEST_COLUMN} CHAR(32)"]
        )

    @property
    def _identity(self) -> list[str]:
        return list(self.key or [_DIGEST_COLUMN])

    def _key_index(self, table: str) -> str:
        return f"CREATE INDEX {table}_key ON {table} ({', '.join(self._identity)})"

    def _fitting(self, column: str) -> str:
        """Build a select expression for ``column`` that raises on strings the database would silently truncate."""
        if self.columns.get(column) != "string":
            return column
        is_too_long = (
            f"octet_length(encode({column}, 'UTF-16LE')) > 2 * {self.text_length}"
        )
        error_expr = f"raise_error('A value of {column} is longer than {self.text_length} characters.')"
        return f"if({is_too_long}, {error_expr}, {column}) AS {column}"

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            name = table.lower() if metadata.storesLowerCaseIdentifiers() else name
            # getTables treats underscores as wildcards, so check the results for an exact match.
            matches = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return any(
                matches.getString("TABLE_NAME") == name
                for _ in iter(matches.next, False)
            )

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jdbc_properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with _STATEMENT_LOCK:
            connection = self.spark._jvm.java.sql.DriverManager.getConnection(
                self.url, jdbc_properties
            )
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()
                connection.close()
