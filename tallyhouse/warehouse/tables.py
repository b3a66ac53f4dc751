"""Warehouse catalog: each table's schema and how incremental batches write to it."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tallyhouse.layout import Layout, parse_layout
from tallyhouse.storage.arrangement import StorageLayout


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    ``columns`` is the analyst-facing schema. In it, facts reference dimensions by natural key and version,
    which preserves the natural key when a lookup fails. ``internal`` holds additional stored columns:
    the surrogate keys that link tables and the state needed by incremental batches. ``key`` uniquely
    identifies a row. Batches upsert on that key if ``upserted`` is set and append otherwise; a row
    matching ``remove_where`` deletes its key. ``arrangement`` is the storage layout used for file skipping.
    """

    columns: Layout
    internal: Layout = field(default_factory=dict)
    key: tuple[str, ...] = ()
    upserted: bool = False
    remove_where: str | None = None
    arrangement: StorageLayout = StorageLayout()

    @property
    def stored(self) -> Layout:
        return {**self.columns, **self.internal}


def _build_surrogate_key_schema(*dimensions: str) -> dict[str, str]:
    return {f"sk_{dimension}_id": "bigint" for dimension in dimensions}


def build_failed_lookup_condition(*dimensions: str) -> str:
    """Build a SQL predicate for fact rows that have a natural key but no matching version in at least one of ``dimensions``."""
    return " OR ".join(
        f"({DIMENSION_ID_COLUMNS[name]} IS NOT NULL AND {name}_version IS NULL)"
        for name in dimensions
    )


DIMENSION_ID_COLUMNS = {
    "account": "account_id",
    "security": "symbol",
    "customer": "customer_id",
}
_VALIDITY_COLUMNS = (
    "is_current boolean, batch_no int, effective_date date, end_date date"
)
_SUPERSEDED_COLUMNS = parse_layout("superseded_on date")

TABLES = {
    "audit": Table(
        parse_layout(
            """line_no bigint, file_name string, data_set string, batch_no int, audit_date date,
            attribute string, int_value bigint, decimal_value decimal(15,5)"""
        )
    ),
    "industry": Table(
        parse_layout("code string, name string, sector_id string"), key=("code",)
    ),
    "status_type": Table(parse_layout("code string, name string"), key=("code",)),
    "tax_rate": Table(
        parse_layout("code string, name string, rate decimal(6,5)"), key=("code",)
    ),
    "trade_type": Table(
        parse_layout("code string, name string, is_sell int, is_market int"),
        key=("code",),
    ),
    "dim_date": Table(
        parse_layout(
            """sk_date_id bigint, date_value date, date_desc string, calendar_year_id int,
            calendar_year_desc string, calendar_qtr_id int, calendar_qtr_desc string, calendar_month_id int,
            calendar_month_desc string, calendar_week_id int, calendar_week_desc string, day_of_week_num int,
            day_of_week_desc string, fiscal_year_id int, fiscal_year_desc string, fiscal_qtr_id int,
            fiscal_qtr_desc string, holiday_flag boolean"""
        ),
        key=("sk_date_id",),
    ),
    "dim_time": Table(
        parse_layout(
            """sk_time_id bigint, time_value string, hour_id int, hour_desc string, minute_id int,
            minute_desc string, second_id int, second_desc string, market_hours_flag boolean,
            office_hours_flag boolean"""
        ),
        key=("sk_time_id",),
    ),
    "dim_broker": Table(
        parse_layout(
            f"""sk_broker_id bigint, broker_id bigint, manager_id bigint, first_name string, last_name string,
            middle_initial string, branch string, office string, phone string, {_VALIDITY_COLUMNS}"""
        ),
        key=("sk_broker_id",),
        arrangement=StorageLayout(["broker_id"]),
    ),
    "dim_company": Table(
        parse_layout(
            f"""sk_company_id bigint, company_id bigint, version int, status string, name string,
            industry string, sp_rating string, is_low_grade boolean, ceo string, address_line1 string,
            address_line2 string, postal_code string, city string, state_prov string, country string,
            description string, founding_date date, {_VALIDITY_COLUMNS}"""
        ),
        {"industry_code": "string", **_SUPERSEDED_COLUMNS},
        key=("sk_company_id",),
    ),
    "dim_security": Table(
        parse_layout(
            f"""sk_security_id bigint, symbol string, version int, issue string, status string, name string,
            exchange_id string, company_id bigint, company_version int, shares_outstanding bigint,
            first_trade date, first_trade_on_exchange date, dividend decimal(10,2), {_VALIDITY_COLUMNS}"""
        ),
        {**_build_surrogate_key_schema("company"), **_SUPERSEDED_COLUMNS},
        key=("sk_security_id",),
        arrangement=StorageLayout(["symbol", "version"]),
    ),
    "financial": Table(
        parse_layout(
            """line_no bigint, company_id bigint, company_version int, fi_year int, fi_quarter int,
            quarter_start date, revenue decimal(15,2), earnings decimal(15,2), basic_eps decimal(10,2),
            diluted_eps decimal(10,2), margin decimal(10,2), inventory decimal(15,2), assets decimal(15,2),
            liabilities decimal(15,2), basic_shares bigint, diluted_shares bigint"""
        ),
        _build_surrogate_key_schema("company"),
        arrangement=StorageLayout(["company_id", "sk_company_id"]),
    ),
    "dim_customer": Table(
        parse_layout(
            f"""sk_customer_id bigint, customer_id bigint, version int, tax_id string, status string,
            last_name string, first_name string, middle_initial string, gender string, tier int, dob date,
            address_line1 string, address_line2 string, postal_code string, city string, state_prov string,
            country string, phone1 string, phone2 string, phone3 string, email1 string, email2 string,
            national_tax_name string, national_tax_rate decimal(6,5), local_tax_name string,
            local_tax_rate decimal(6,5), agency_id string, credit_rating int, net_worth bigint,
            marketing_nameplate string, {_VALIDITY_COLUMNS}"""
        ),
        _SUPERSEDED_COLUMNS,
        key=("sk_customer_id",),
        upserted=True,
        arrangement=StorageLayout(["customer_id", "version"]),
    ),
    "dim_account": Table(
        parse_layout(
            f"""sk_account_id bigint, account_id bigint, version int, customer_id bigint, customer_version int,
            broker_id bigint, status string, account_desc string, tax_status int, {_VALIDITY_COLUMNS}"""
        ),
        {**_build_surrogate_key_schema("customer", "broker"), **_SUPERSEDED_COLUMNS},
        key=("sk_account_id",),
        upserted=True,
        arrangement=StorageLayout(["account_id", "version"]),
    ),
    "dim_trade": Table(
        parse_layout(
            """trade_id bigint, create_date_key bigint, create_time_key bigint, close_date_key bigint,
            close_time_key bigint, status string, trade_type string, cash_flag boolean, symbol string,
            security_version int, company_id bigint, company_version int, account_id bigint,
            account_version int, customer_id bigint, customer_version int, broker_id bigint, quantity int,
            bid_price decimal(8,2), executed_by string, trade_price decimal(8,2), fee decimal(10,2),
            commission decimal(10,2), tax decimal(10,2), batch_no int"""
        ),
        _build_surrogate_key_schema(
            "security", "company", "account", "customer", "broker"
        ),
        key=("trade_id",),
        upserted=True,
        arrangement=StorageLayout(["trade_id"]),
    ),
    "prospect": Table(
        parse_layout(
            """agency_id string, record_date_key bigint, update_date_key bigint, batch_no int,
            is_customer boolean, last_name string, first_name string, middle_initial string, gender string,
            address_line1 string, address_line2 string, postal_code string, city string, state string,
            country string, phone string, income int, number_cars int, number_children int,
            marital_status string, age int, credit_rating int, own_or_rent_flag string, employer string,
            number_credit_cards int, net_worth bigint, marketing_nameplate string"""
        ),
        parse_layout("change_class string"),
        key=("agency_id",),
        upserted=True,
        arrangement=StorageLayout(["agency_id"]),
    ),
    "fact_cash_balances": Table(
        parse_layout(
            """account_id bigint, balance_date date, batch_no int, date_key bigint, account_version int,
            customer_id bigint, customer_version int, day_total decimal(15,2), cash decimal(15,2)"""
        ),
        {**_build_surrogate_key_schema("account", "customer"), "ends_batch": "boolean"},
        arrangement=StorageLayout(
            ["account_id", "balance_date"],
            apart=build_failed_lookup_condition("account"),
        ),
    ),
    "fact_holdings": Table(
        parse_layout(
            """seq_no bigint, trade_id bigint, current_trade_id bigint, customer_id bigint,
            customer_version int, account_id bigint, account_version int, symbol string, security_version int,
            company_id bigint, company_version int, date_key bigint, time_key bigint,
            current_price decimal(8,2), current_holding int, batch_no int"""
        ),
        _build_surrogate_key_schema("customer", "account", "security", "company"),
        arrangement=StorageLayout(
            ["account_id"], apart=build_failed_lookup_condition("account", "security")
        ),
    ),
    "fact_market_history": Table(
        parse_layout(
            """seq_no bigint, symbol string, quote_date date, date_key bigint, security_version int,
            company_id bigint, company_version int, pe_ratio decimal(10,2), dividend_yield decimal(5,2),
            high_52w decimal(8,2), high_52w_date_key bigint, low_52w decimal(8,2), low_52w_date_key bigint,
            close_price decimal(8,2), day_high decimal(8,2), day_low decimal(8,2), volume bigint, batch_no int"""
        ),
        _build_surrogate_key_schema("security", "company"),
        arrangement=StorageLayout(
            ["symbol", "quote_date"], apart=build_failed_lookup_condition("security")
        ).by_month("quote_date"),
    ),
    "fact_watches": Table(
        parse_layout(
            """seq_no bigint, customer_id bigint, customer_version int, symbol string, security_version int,
            placed_date_key bigint, removed_date_key bigint, batch_no int"""
        ),
        _build_surrogate_key_schema("customer", "security")
        | parse_layout(
            "placed_at timestamp_ntz, removed_at timestamp_ntz, removed_batch_no int, removed_seq_no bigint"
        ),
        key=("batch_no", "seq_no"),
        upserted=True,
        arrangement=StorageLayout(["customer_id", "symbol"]),
    ),
    "di_messages": Table(
        parse_layout(
            """batch_no int, message_type string, message_source string, message_text string,
            message_data string, message_time timestamp"""
        )
    ),
}

CODE_TABLES = ("industry", "status_type", "tax_rate", "trade_type")

# Tables modified by incremental batches. All other tables are written only by the initial batch.
MUTABLE_TABLES = (
    "dim_customer",
    "dim_account",
    "dim_trade",
    "prospect",
    "fact_cash_balances",
    "fact_holdings",
    "fact_market_history",
    "fact_watches",
    "di_messages",
)

# Columns that identify a row without a surrogate key. A fact delivered twice is stored twice under the same key.
NATURAL_KEYS = {
    "dim_customer": ("customer_id", "version"),
    "dim_account": ("account_id", "version"),
    "dim_security": ("symbol", "version"),
    "dim_trade": ("trade_id",),
    "prospect": ("agency_id",),
    "fact_cash_balances": ("batch_no", "account_id", "balance_date"),
    "fact_holdings": ("batch_no", "seq_no"),
    "fact_market_history": ("batch_no", "seq_no"),
    "fact_watches": ("batch_no", "seq_no"),
}

# State that incremental batches need from the cash balance and watch fact tables.
# It is committed with those tables and does not grow with their history.
WORKING_TABLES = {
    "latest_balances": Table(
        parse_layout(
            "account_id bigint, account_version int, batch_no int, balance_date date, cash decimal(15,2)"
        ),
        key=("account_id", "account_version"),
        upserted=True,
        arrangement=StorageLayout(["account_id", "account_version"]),
    ),
    "open_watches": replace(
        TABLES["fact_watches"], remove_where="removed_at IS NOT NULL"
    ),
}

# Operational tables that each load writes alongside the warehouse tables for monitoring.
OPERATIONS_TABLES = {
    "quarantine": Table(
        parse_layout("batch_no int, file_name string, line_no bigint, record string")
    ),
    "load_checks": Table(
        parse_layout(
            "batch_no int, table_name string, column_name string, rule string, checked_rows bigint, violations bigint"
        )
    ),
}

ALL_TABLES = TABLES | WORKING_TABLES | OPERATIONS_TABLES


def drop_internal_columns(df: DataFrame, table: str) -> DataFrame:
    """Select only the table's analyst-facing columns."""
    return df.selectExpr(*TABLES[table].columns)
