"""Static tables loaded from small files: date and time dimensions, code tables and audit control totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import second_of_day
from tallyhouse.operators.relational import aggregate, project
from tallyhouse.sources.delimited import LineFormat
from tallyhouse.warehouse.tables import TABLES


def _build_pipe_format(
    file_name: str, table: str, *required_columns: str
) -> LineFormat:
    return LineFormat(
        f"file_name = '{file_name}'", TABLES[table].columns, required_columns
    )


# Source line format for each table. The first required field is the deduplication key.
STATIC_FORMATS = {
    "dim_date": _build_pipe_format("Date.txt", "dim_date", "date_value", "sk_date_id"),
    "dim_time": _build_pipe_format("Time.txt", "dim_time", "time_value", "sk_time_id"),
    "industry": _build_pipe_format("Industry.txt", "industry", "code"),
    "status_type": _build_pipe_format("StatusType.txt", "status_type", "code"),
    "tax_rate": _build_pipe_format("TaxRate.txt", "tax_rate", "code"),
    "trade_type": _build_pipe_format("TradeType.txt", "trade_type", "code"),
    "audit": LineFormat(
        "endswith(file_name, '_audit.csv') AND trim(substring_index(line, ',', 1)) <> 'DataSet'",
        {
            name: data_type
            for name, data_type in TABLES["audit"].columns.items()
            if name not in ("line_no", "file_name")
        },
        separator=",",
        strip=True,
    ),
}


def build_static_table(lines: DataFrame, table: str) -> DataFrame:
    """Build the date dimension, time dimension or a code table, keeping the first line for each key."""
    line_format = STATIC_FORMATS[table]
    key_col = line_format.required[0]
    first_value_exprs = {
        name: f"min_by({name}, line_no)"
        for name in line_format.columns
        if name != key_col
    }
    return aggregate(line_format.parse(lines), [key_col], **first_value_exprs)


def build_audit(lines: DataFrame) -> DataFrame:
    """Parse the control totals in the source systems' audit files, one row per line."""
    return STATIC_FORMATS["audit"].parse(lines)


def get_invalid_lines(lines: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Return the source lines of the given tables that fail validation."""
    invalid_lines = lines.filter(
        " OR ".join(STATIC_FORMATS[table].is_unusable for table in tables)
    )
    return project(invalid_lines, "file_name", "line_no", record="line")


def with_date_keys(df: DataFrame, dates: DataFrame, /, **date_exprs: str) -> DataFrame:
    """Add a date key column for each date expression. The key is null if the date is not in ``dates``.

    The date dimension has at most one row per day, so it is always safe to broadcast.
    """
    return _with_lookup_keys(
        df, project(dates, _value="date_value", _key="sk_date_id"), date_exprs
    )


def with_time_keys(
    df: DataFrame, times: DataFrame, /, **timestamp_exprs: str
) -> DataFrame:
    """Add a time key column for each timestamp expression. At most 86,400 rows are broadcast."""
    valid_times = times.filter(
        r"time_value RLIKE r'\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z'"
    )
    second_of_day_expr = "int(left(time_value, 2)) * 3600 + int(substring(time_value, 4, 2)) * 60 + int(right(time_value, 2))"
    value_exprs = {
        name: second_of_day(timestamp) for name, timestamp in timestamp_exprs.items()
    }
    return _with_lookup_keys(
        df,
        project(valid_times, _value=second_of_day_expr, _key="sk_time_id"),
        value_exprs,
    )


def _with_lookup_keys(
    df: DataFrame, keys: DataFrame, value_exprs: dict[str, str]
) -> DataFrame:
    for name, value_expr in value_exprs.items():
        lookup = project(keys, _listed="_value", **{name: "_key"}).hint("broadcast")
        df = df.join(lookup, F.expr(f"{value_expr} = _listed"), "left").drop("_listed")
    return df
