"""Table constraints that a database would enforce on insert but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyhouse.operators.relational import aggregate, project, union_all
from tallyhouse.warehouse.tables import TABLES

_REPORT_COLUMNS = "table_name, column_name, rule, checked_rows, violations"


class Constraint(NamedTuple):
    column: str
    rule: str
    broken_when: str


class ConstraintViolationError(ValueError):
    """Raised in strict mode when rows violate a constraint."""


def _not_null(columns: str) -> list[Constraint]:
    return [
        Constraint(column, "not_null", f"{column} IS NULL")
        for column in columns.split()
    ]


def _not_null_or_blank(columns: str) -> list[Constraint]:
    return _not_null(columns) + [
        Constraint(column, "not_blank", f"{column} = ''") for column in columns.split()
    ]


def _max_length(**limits: int) -> list[Constraint]:
    return [
        Constraint(column, "length", f"length({column}) > {limit}")
        for column, limit in limits.items()
    ]


def _one_of(**domains: tuple) -> list[Constraint]:
    return [
        Constraint(column, "domain", f"{column} NOT IN {values}")
        for column, values in domains.items()
    ]


def _not_null_except(table: str, nullable_columns: str) -> list[Constraint]:
    return _not_null(
        " ".join(
            column
            for column in TABLES[table].columns
            if column not in nullable_columns.split()
        )
    )


# The constraints that source records violate most often. A null version or key indicates a failed lookup.
CORE_CONSTRAINTS = {
    "dim_customer": _not_null(
        "tax_id status last_name first_name dob address_line1 postal_code city state_prov"
    )
    + _max_length(last_name=30, first_name=30, address_line1=80, email1=50),
    "dim_account": _not_null("broker_id customer_version status tax_status")
    + _max_length(account_desc=50)
    + _one_of(tax_status=(0, 1, 2)),
    "dim_trade": _not_null(
        """create_date_key status trade_type cash_flag security_version company_version account_version
        customer_version bid_price executed_by"""
    )
    + _max_length(executed_by=64)
    + [Constraint("bid_price", "domain", "abs(bid_price) >= 10000")],
    "prospect": _not_null("last_name first_name city state")
    + _max_length(last_name=30, employer=30)
    + _one_of(
        gender=("F", "M", "U"),
        marital_status=("S", "M", "D", "W", "U"),
        own_or_rent_flag=("O", "R", "U"),
    ),
}

# The full set of required-value, maximum-length and domain constraints for each table.
CONSTRAINTS = {
    "audit": _not_null("data_set attribute") + _max_length(data_set=20, attribute=50),
    "industry": _not_null("name sector_id") + _max_length(code=2, name=50, sector_id=4),
    "status_type": _not_null("name") + _max_length(code=4, name=10),
    "tax_rate": _not_null("name rate") + _max_length(code=4, name=50),
    "trade_type": _not_null("name is_sell is_market") + _max_length(code=3, name=12),
    "dim_date": _not_null_except("dim_date", "sk_date_id date_value holiday_flag"),
    "dim_time": _not_null_except(
        "dim_time", "sk_time_id time_value market_hours_flag office_hours_flag"
    ),
    "dim_broker": _not_null_or_blank("first_name last_name")
    + _max_length(
        first_name=50, last_name=50, middle_initial=1, branch=50, office=50, phone=14
    ),
    "dim_company": _not_null_or_blank(
        "status name industry ceo postal_code city state_prov description"
    )
    + _max_length(
        status=10, name=60, industry=50, ceo=100, address_line1=80, address_line2=80
    )
    + _max_length(postal_code=12, city=25, state_prov=20, country=24, description=150),
    "dim_security": _not_null_or_blank("symbol issue status name exchange_id")
    + _not_null(
        "company_id company_version shares_outstanding first_trade first_trade_on_exchange dividend"
    )
    + _max_length(symbol=15, issue=6, status=10, name=70, exchange_id=6),
    "financial": _not_null_except("financial", "line_no company_id"),
    "dim_customer": CORE_CONSTRAINTS["dim_customer"]
    + _max_length(
        tax_id=20,
        status=10,
        middle_initial=1,
        address_line2=80,
        postal_code=12,
        city=25,
        state_prov=20,
    )
    + _max_length(
        country=24,
        phone1=30,
        phone2=30,
        phone3=30,
        email2=50,
        national_tax_name=50,
        local_tax_name=50,
    )
    + _max_length(agency_id=30, marketing_nameplate=100),
    "dim_account": CORE_CONSTRAINTS["dim_account"] + _max_length(status=10),
    "dim_trade": CORE_CONSTRAINTS["dim_trade"]
    + _not_null("create_time_key")
    + _max_length(status=10, trade_type=12)
    + [Constraint("quantity", "domain", "quantity NOT BETWEEN -999999 AND 999999")],
    "prospect": CORE_CONSTRAINTS["prospect"]
    + _not_null("record_date_key update_date_key")
    + _max_length(
        agency_id=30,
        first_name=30,
        middle_initial=1,
        address_line1=80,
        address_line2=80,
        postal_code=12,
    )
    + _max_length(city=25, state=20, country=24, phone=30, marketing_nameplate=100),
    "fact_cash_balances": _not_null("date_key account_version customer_version cash"),
    "fact_holdings": _not_null(
        "customer_version account_version security_version company_version date_key time_key current_price"
    ),
    "fact_market_history": _not_null_except(
        "fact_market_history", "seq_no symbol quote_date company_id pe_ratio batch_no"
    ),
    "fact_watches": _not_null("customer_version security_version placed_date_key"),
}


def violation_counts_expr(rules: Sequence[Constraint]) -> str:
    """Return an aggregate expression for an array of the row count followed by each rule's violation count."""
    counts = [
        "count(*)",
        *(f"count_if({constraint.broken_when})" for constraint in rules),
    ]
    return f"array({', '.join(counts)}) AS counts"


def check_constraints(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[Constraint]] = CONSTRAINTS,
) -> DataFrame:
    """Return the violation count per table, column and rule, scanning each table once."""
    return union_all(
        _build_violation_report(name, df, rules[name]) for name, df in tables.items()
    )


def report_observed_violations(
    spark: SparkSession, observations: Mapping[str, Observation]
) -> DataFrame:
    """Build the ``check_constraints`` report from ``violation_counts_expr`` metrics observed during the writes."""
    report_rows = []
    for table, observation in observations.items():
        row_count, *violations = observation.get["counts"]
        report_rows += [
            (table, rule.column, rule.rule, row_count, count)
            for rule, count in zip(CONSTRAINTS[table], violations)
        ]
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, report_rows))} AS report({_REPORT_COLUMNS})"
    ).coalesce(1)


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys in each dimension, in the same report format as ``check_constraints``."""
    keys = union_all(
        project(
            df,
            table_name=f"'{name}'",
            column_name=f"'{TABLES[name].key[0]}'",
            key=TABLES[name].key[0],
        )
        for name, df in tables.items()
    )
    counts = aggregate(
        keys,
        ["table_name", "column_name"],
        checked_rows="count(*)",
        violations="count(key) - count(DISTINCT key)",
    )
    return project(
        counts,
        "table_name",
        "column_name",
        "'unique' AS rule",
        "checked_rows",
        "violations",
    )


def enforce_constraints(report: DataFrame) -> None:
    """Strict mode: raise ``ConstraintViolationError`` if the report (one row per rule) contains any violations."""
    error_messages = [
        f"{row.table_name}.{row.column_name} ({row.rule}): {row.violations} rows"
        for row in report.filter("violations > 0").collect()
    ]
    if error_messages:
        raise ConstraintViolationError("; ".join(sorted(error_messages)))


def _build_violation_report(
    table: str, df: DataFrame, rules: Sequence[Constraint]
) -> DataFrame:
    stack_args = [
        f"'{table}', '{rule.column}', '{rule.rule}', counts[0], counts[{index}]"
        for index, rule in enumerate(rules, start=1)
    ]
    counts = df.selectExpr(violation_counts_expr(rules))
    return counts.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({_REPORT_COLUMNS})"
    )
