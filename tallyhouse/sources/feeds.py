"""Source feed schemas, file format options and the batch interface."""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.layout import Layout, parse_layout

HISTORICAL_BATCH = 1


@dataclass(frozen=True)
class Dialect:
    """Format options for the source files.

    ``quoted``: fields in pipe-delimited files may be quoted. Comma-delimited files always allow quoting.
    ``numbered``: each line of the first batch's pipe-delimited, audit and FINWIRE files starts with the
    source record number and a pipe. Without a record number, the line's position in the file is used.
    ``escaped``: non-XML text encodes line breaks as ``%0A`` and ``%0D``, and a percent sign as ``%25``.
    """

    quoted: bool = True
    numbered: bool = False
    escaped: bool = False


@dataclass(frozen=True)
class DelimitedFeed:
    """Definition of a headerless delimited file. Records missing a ``required`` value are rejected."""

    file_name: str
    columns: Layout
    required: tuple[str, ...]

    @property
    def separator(self) -> str:
        return "," if self.file_name.endswith(".csv") else "|"

    def as_change_feed(self) -> DelimitedFeed:
        """Return the incremental variant of this feed, with a leading CDC flag and sequence number."""
        return DelimitedFeed(
            self.file_name,
            {**CHANGE_COLUMNS, **self.columns},
            ("seq_no", *self.required),
        )

    def as_numbered(self) -> DelimitedFeed:
        """Return the historical variant of this feed with a leading source record number."""
        return DelimitedFeed(
            self.file_name,
            {"line_no": "bigint", **self.columns},
            ("line_no", *self.required),
        )


CHANGE_COLUMNS = parse_layout("cdc_flag string, seq_no bigint")
PHONE_PARTS = ("c_ctry_code", "c_area_code", "c_local", "c_ext")
PHONES = ("c_phone_1", "c_phone_2", "c_phone_3")

CUSTOMER_DETAILS = parse_layout(
    """c_l_name string, c_f_name string, c_m_name string, c_gndr string, c_tier int, c_dob date,
    c_adline1 string, c_adline2 string, c_zipcode string, c_city string, c_state_prov string, c_ctry string"""
)
CUSTOMER_CONTACT_AND_TAX = parse_layout(
    "c_prim_email string, c_alt_email string, c_lcl_tx_id string, c_nat_tx_id string"
)

DELIMITED_FEEDS = {
    "hr_employees": DelimitedFeed(
        "HR.csv",
        parse_layout(
            """employee_id bigint, manager_id bigint, first_name string, last_name string, middle_initial string,
            job_code int, branch string, office string, phone string"""
        ),
        required=("employee_id",),
    ),
    "prospects": DelimitedFeed(
        "Prospect.csv",
        parse_layout(
            """agency_id string, last_name string, first_name string, middle_initial string, gender string,
            address_line1 string, address_line2 string, postal_code string, city string, state string,
            country string, phone string, income int, number_cars int, number_children int,
            marital_status string, age int, credit_rating int, own_or_rent_flag string, employer string,
            number_credit_cards int, net_worth bigint"""
        ),
        required=("agency_id",),
    ),
    "trades": DelimitedFeed(
        "Trade.txt",
        parse_layout(
            """t_id bigint, t_dts timestamp_ntz, t_st_id string, t_tt_id string, t_is_cash string,
            t_s_symb string, t_qty int, t_bid_price decimal(8,2), t_ca_id bigint, t_exec_name string,
            t_trade_price decimal(8,2), t_chrg decimal(10,2), t_comm decimal(10,2), t_tax decimal(10,2)"""
        ),
        required=(
            "t_id",
            "t_dts",
            "t_st_id",
            "t_tt_id",
            "t_s_symb",
            "t_qty",
            "t_ca_id",
        ),
    ),
    "trade_history": DelimitedFeed(
        "TradeHistory.txt",
        parse_layout("th_t_id bigint, th_dts timestamp_ntz, th_st_id string"),
        required=("th_t_id", "th_dts", "th_st_id"),
    ),
    "holding_history": DelimitedFeed(
        "HoldingHistory.txt",
        parse_layout(
            "hh_h_t_id bigint, hh_t_id bigint, hh_before_qty int, hh_after_qty int"
        ),
        required=("hh_h_t_id", "hh_t_id", "hh_before_qty", "hh_after_qty"),
    ),
    "cash_transactions": DelimitedFeed(
        "CashTransaction.txt",
        parse_layout(
            "ct_ca_id bigint, ct_dts timestamp_ntz, ct_amt decimal(15,2), ct_name string"
        ),
        required=("ct_ca_id", "ct_dts"),
    ),
    "daily_market": DelimitedFeed(
        "DailyMarket.txt",
        parse_layout(
            """dm_date date, dm_s_symb string, dm_close decimal(8,2), dm_high decimal(8,2),
            dm_low decimal(8,2), dm_vol bigint"""
        ),
        required=("dm_date", "dm_s_symb"),
    ),
    "watch_history": DelimitedFeed(
        "WatchHistory.txt",
        parse_layout(
            "w_c_id bigint, w_s_symb string, w_dts timestamp_ntz, w_action string"
        ),
        required=("w_c_id", "w_s_symb", "w_dts", "w_action"),
    ),
    "customer_changes": DelimitedFeed(
        "Customer.txt",
        {
            **parse_layout("c_id bigint, c_tax_id string, st_id string"),
            **CUSTOMER_DETAILS,
            **{f"{phone}_{part}": "string" for phone in PHONES for part in PHONE_PARTS},
            **CUSTOMER_CONTACT_AND_TAX,
        },
        required=("c_id",),
    ),
    "account_changes": DelimitedFeed(
        "Account.txt",
        parse_layout(
            "ca_id bigint, ca_b_id bigint, c_id bigint, ca_name string, ca_tax_st int, st_id string"
        ),
        required=("ca_id", "c_id"),
    ),
}

# Feeds present in every batch: plain records in the historical batch, CDC records in incremental batches.
FACT_FEEDS = (
    "trades",
    "holding_history",
    "cash_transactions",
    "daily_market",
    "watch_history",
)

# Sort key that orders fact feed records by arrival.
DELIVERY_ORDER = ("batch_no", "seq_no")


class Batch(ABC):
    """A single batch of source feeds. Each feed has the same schema regardless of where it is read from."""

    number: int

    @property
    @abstractmethod
    def date(self) -> datetime.date:
        """The business date of the batch."""

    @abstractmethod
    def feed(self, name: str) -> DataFrame:
        """Return the successfully parsed records of a feed."""

    @abstractmethod
    def unreadable(self) -> DataFrame:
        """Return the rejected records that ``feed`` excludes, as ``file_name``, ``line_no`` and ``record``."""

    @abstractmethod
    def delivery(self) -> dict[str, object]:
        """Return the batch's source metadata, which the warehouse stores so that it can reload the batch."""

    def release(self) -> None:
        """Drop references to any feed data staged in scratch storage."""
