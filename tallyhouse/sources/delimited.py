"""Readers for pipe- and comma-delimited files with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import empty_to_null, to_type
from tallyhouse.layout import Layout, to_ddl
from tallyhouse.operators.relational import with_columns, project
from tallyhouse.sources.feeds import DelimitedFeed, Dialect
from tallyhouse.sources.ordering import FILE_NAME, stage_in_file_order
from tallyhouse.storage.scratch import materialize


class ParseResult(NamedTuple):
    """Parser output. Each input record is either in the valid ``records`` or in ``rejects`` with its raw text."""

    records: DataFrame
    rejects: DataFrame


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    feed: DelimitedFeed,
    *,
    quoted: bool = True,
    escaped: bool = False,
    numbered: bool = False,
) -> ParseResult:
    """Read a feed's files in one pass, rejecting lines with the wrong field count or an invalid value.

    Only empty fields become null, so leading zeros, surrounding spaces and the literal NA are preserved. If
    ``quoted``, a field may be enclosed in double quotes, with embedded quotes doubled, and ``""`` is
    an empty string; otherwise quotes are ordinary characters. For ``escaped``, see ``Dialect``.
    ``numbered`` adds a ``line_no`` column.
    """
    raw_columns = {column: f"_sent_{column}" for column in feed.columns}
    raw_df = spark.read.csv(
        list(paths),
        schema=to_ddl(dict.fromkeys([*raw_columns.values(), "_broken"], "string")),
        sep=feed.separator,
        quote='"' if quoted else "",
        escape='"',
        nullValue="\u0000",
        columnNameOfCorruptRecord="_broken",
    )
    cast_exprs = {
        name: f"try_cast({empty_to_null(raw_columns[name])} AS {data_type})"
        for name, data_type in feed.columns.items()
        if data_type != "string"
    }
    is_invalid = " OR ".join(
        [
            "_broken IS NOT NULL",
            *(f"{name} IS NULL" for name in feed.required),
            *(f"{name} IS NULL AND {raw_columns[name]} <> ''" for name in cast_exprs),
        ]
    )
    raw_fields = ", ".join(
        f"coalesce({raw_column}, '')" for raw_column in raw_columns.values()
    )
    string_exprs = {
        name: _unescape(raw_column) if escaped else raw_column
        for name, raw_column in raw_columns.items()
    }
    flagged_df = project(
        project(raw_df, "*", **{**string_exprs, **cast_exprs}),
        *feed.columns,
        file_name=f"if({is_invalid}, {FILE_NAME}, NULL)",
        record=f"if({is_invalid}, coalesce(_broken, concat_ws('{feed.separator}', {raw_fields})), NULL)",
    )
    staged_df = stage_in_file_order(flagged_df) if numbered else materialize(flagged_df)
    line_no = "line_no" if numbered else "CAST(NULL AS bigint)"
    return ParseResult(
        staged_df.filter("record IS NULL").drop("file_name", "record"),
        project(
            staged_df.filter("record IS NOT NULL"),
            "file_name",
            "record",
            line_no=line_no,
        ),
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Read text files as ``file_name``, ``line`` and ``line_no`` (the source record number, or else the line position)."""
    source_line_no, line = "bigint(NULL)", "value"
    if dialect.numbered:
        source_line_no = (
            r"try_cast(nullif(regexp_extract(value, r'\A(-?\d+)\|'), '') AS bigint)"
        )
        line = f"nvl2({source_line_no}, substring(value, instr(value, '|') + 1), value)"
    line = _unescape(line) if dialect.escaped else line
    lines = stage_in_file_order(
        project(
            spark.read.text(list(paths)),
            file_name=FILE_NAME,
            line=line,
            _sent_no=source_line_no,
        )
    )
    return with_columns(lines, line_no="coalesce(_sent_no, line_no)").drop("_sent_no")


def _unescape(expr: str) -> str:
    """Decode percent escapes. Few values have any, so check first with ``contains``, which is much faster than ``replace``."""
    decoded = (
        rf"replace(replace(replace({expr}, '%0A', '\n'), '%0D', '\r'), '%25', '%')"
    )
    return f"if(contains({expr}, '%'), {decoded}, {expr})"


@dataclass(frozen=True)
class LineFormat:
    """An unquoted, delimited format for a subset of the rows in a table of ``line_no``, ``file_name`` and ``line``.

    Empty or unparseable fields become null. A line is invalid if a ``required`` field is null
    or if it has the wrong number of fields.
    """

    applies_to: str
    columns: Layout
    required: Sequence[str] = ()
    separator: str = "|"
    strip: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the valid lines of this format into typed columns, keeping ``line_no`` and ``file_name``."""
        # The explode blocks predicate pushdown, which would otherwise evaluate the split again in the filter.
        split_df = project(
            lines.filter(self.applies_to), "*", _fields=f"explode(array({self._split}))"
        )
        return project(
            split_df.filter(self._usable("_fields")),
            "line_no",
            "file_name",
            **self._typed("_fields"),
        )

    @property
    def is_unusable(self) -> str:
        """SQL predicate matching the lines of this format that ``parse`` rejects."""
        return f"({self.applies_to} AND NOT ({self._usable(self._split)}))"

    @property
    def _split(self) -> str:
        return rf"split(line, r'\{self.separator}')"

    def _typed(self, fields_expr: str) -> dict[str, str]:
        raw_exprs = (
            f"get({fields_expr}, {index})" for index in range(len(self.columns))
        )
        return {
            name: to_type(f"trim({expr})" if self.strip else expr, data_type)
            for expr, (name, data_type) in zip(raw_exprs, self.columns.items())
        }

    def _usable(self, fields_expr: str) -> str:
        not_null_checks = (
            f"{self._typed(fields_expr)[name]} IS NOT NULL" for name in self.required
        )
        return " AND ".join(
            [f"size({fields_expr}) = {len(self.columns)}", *not_null_checks]
        )
