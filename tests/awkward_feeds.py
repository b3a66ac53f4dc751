"""Generate small synthetic staged feeds with a high rate of edge cases.

Keys, dates and amounts are drawn from short lists, so duplicate keys, ties and conflicting rows are
frequent. Each feed is skewed, with one hot key holding about a third of its rows. There are four batches.
"""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet

from tallyhouse.sources import newswire
from tallyhouse.sources.feeds import PHONE_PARTS, PHONES
from tallyhouse.sources.staged import STAGED_TABLES
from tests.helpers import make_arrow_table, parse_date

BATCH_DATES = {1: "2022-05-31", 2: "2022-06-30", 3: "2022-07-31", 4: "2022-08-31"}

# The last date is missing from the date dimension, and 02:30 on 2021-03-14 falls in New York's DST gap.
DAYS = """2020-02-29 2020-03-01 2020-12-31 2021-01-01 2021-02-27 2021-02-28 2021-03-01 2021-03-11 2021-03-14 2021-03-31
    2021-04-13 2021-06-30 2021-07-01 2022-03-01 2022-05-31 2022-06-30 2022-07-15 2022-07-31 2022-08-31
    2023-01-02""".split()
TIMES = [
    "00:00:00",
    "02:30:00",
    "02:30:00.750",
    "09:30:01",
    "23:59:59.999999",
    "12:34:56",
]
CUSTOMERS = [7] * 7 + list(range(1, 14)) + [2**62]
ACCOUNTS = [30] * 8 + list(range(31, 46)) + [2**61]
SYMBOLS = ["HOT"] * 4 + ["hot", "ÆØ", "AB", "AB ", "CD", "EF", "GH", "NONE"]
TRADES = [500] * 30 + list(range(501, 560)) + [2**60]
LAST_NAMES = ["Ode", "ode", "Odé", "Oden", "O & 'D", "NA"]
STREETS = [
    "1 Elm Way",
    "1 ELM WAY",
    "11 Elm Way",
    " 2 Oak, Row",
    "3 Fir Path",
    "4 Ash Walk",
]


class _FeedGenerator(random.Random):
    def some(self, *options):
        """Return a random option, or None with 12% probability."""
        return None if self.random() < 0.12 else self.choice(options)

    def amount(self, *options: str) -> Decimal | None:
        return self.some(*map(Decimal, options))

    def price(self) -> Decimal | None:
        return self.amount(
            "0.00",
            "0.01",
            "9.00",
            "10.00",
            "10.00",
            "11.00",
            "11.01",
            "-2.50",
            "999999.99",
        )

    def moment(self) -> datetime.datetime:
        return datetime.datetime.fromisoformat(
            f"{self.choice(DAYS)} {self.choice(TIMES)}"
        )

    def delivered(self, count: int, make_row) -> list[tuple]:
        """Generate rows with batch and CDC metadata, including duplicates and out-of-order sequence numbers."""
        rows = []
        for seq_no in self.sample(range(10 * count), count):
            batch_no = self.choice([1, 1, 1, 1, 2, 3, 4])
            rows += [
                (*make_row(), batch_no, self.some("I", "U"), seq_no)
            ] * self.choice([1, 1, 1, 1, 1, 2])
        return rows + [rows[0]] * 25

    def static_lines(self) -> list[tuple]:
        lines = [
            (batch_no, "BatchDate.txt", date) for batch_no, date in BATCH_DATES.items()
        ]
        for date in map(parse_date, DAYS[:-1]):
            quarter = f"{date.year}{(date.month + 2) // 3}"
            periods = f"{date.year}|Y|{quarter}|Q|1|M|1|W|1|D|{date.year + (date.month > 9)}|F|n/a||TRUE"
            lines.append((1, "Date.txt", f"{date:%Y%m%d}|{date}|a day|{periods}"))
        lines_by_file = {
            "Date.txt": [
                lines[-1][2].replace("a day", "again"),
                "1|too short",
                "x|2020-01-01" + "|" * 16,
            ],
            "Time.txt": [
                f"0{time[:8].replace(':', '')}|{time[:8]}|1|h|2|m|3|s|0|"
                for time in TIMES[:-1]
            ]
            + ["9" + "|" * 9],
            "Industry.txt": [
                'AA|Farms, "big"|S1',
                "BB|Mills|S1",
                "CC|Banks|S2",
                "AA|Again|S3",
                "DD||",
                "|No code|S1",
            ],
            "StatusType.txt": [
                "PNDG|Open",
                "SBMT|Sent",
                "CMPT|Done",
                "CNCL|Off",
                "ACTV|On",
                "INAC|Gone|surplus",
            ],
            "TaxRate.txt": [
                "N1|National|0.25",
                "L1|Local|0.01500",
                "L2|Unreadable|n/a",
            ],
            "TradeType.txt": [
                "TMB|Buy now|0|1",
                "TMS|Sell now|1|1",
                "TLB|Buy later||0",
            ],
            "Feeds_audit.csv": [
                "DataSet , BatchID,Date, Attribute ,Value , DValue",
                " DimBroker ,1,, HR_BROKERS ,4,",
                "DimBroker,1,2022-05-31,HR_BROKERS,3,1.5",
                "DimCompany,1,,FW_CMP_DUP,-1,",
                "DimTrade,2,n/a,T_RECORDS,5,n/a",
                "Prospect,,,P_NEW,5,",
                "too,short",
            ],
        }
        lines += [
            (1, file_name, line)
            for file_name, file_lines in lines_by_file.items()
            for line in file_lines
        ]
        return [(seq_no, *line) for seq_no, line in enumerate(lines)]

    def hr_employees(self) -> list[tuple]:
        managers = {
            emp_id: self.some(emp_id - 1, emp_id - 1, emp_id - 1, 1, emp_id)
            for emp_id in range(1, 40)
        }
        managers |= {40: 41, 41: 42, 42: 40, 43: 42}
        return [
            (
                emp_id,
                manager_id,
                "Ann",
                self.some("NA"),
                None,
                self.some(314, 314, 7),
                self.some("N", "S"),
                "007",
                None,
            )
            for emp_id, manager_id in managers.items()
        ]

    def element(self, name: str, *contents: str) -> str:
        escaped = (
            self.choice(contents)
            if contents[0].startswith("<")
            else self.choice(contents).replace("&", "&amp;")
        )
        return self.choice(["", f"<{name}/>", *[f"<{name}>{escaped}</{name}>"] * 4])

    def attribute(self, name: str, *options: str) -> str:
        return self.choice(
            [
                "",
                f' {name}=""',
                f' {name}="{self.choice(options)}"',
                f" {name}='{self.choice(options)}'",
            ]
        )

    def body(self) -> str | None:
        def make_parent(name: str, *children: str) -> str:
            return self.choice(["", *[f"\n <{name}>{''.join(children)}</{name}>"] * 2])

        local_numbers = [f"555-01{i:02}" for i in range(30)]
        emails = [f"{prefix}{i}@mail.example" for prefix in "aA" for i in range(20)]
        phones = (
            make_parent(
                f"C_PHONE_{i}",
                self.element("C_CTRY_CODE", "1"),
                self.element("C_AREA_CODE", "020"),
                self.element("C_LOCAL", *local_numbers),
                self.element("C_EXT", "07"),
            )
            for i in (1, 2, 3)
        )
        attributes = (
            self.attribute("C_TAX_ID", "T-1", "T-2")
            + self.attribute("C_GNDR", "f", "M", "x")
            + self.attribute("C_TIER", "1", "3", "7", "X", "02")
            + self.attribute(
                "C_DOB",
                "1922-05-30",
                "1922-05-31",
                "2022-05-31",
                "2022-06-01",
                "1980-02-30",
                "1980-1-2",
            )
        )
        accounts = (
            f"<Account{self.attribute('CA_TAX_ST', '0', '2', '9', 'x')}>"
            f"{self.element('CA_NAME', 'Fund', 'x' * 51)}</Account>"
            for _ in range(self.choice([0, 1, 1, 2]))
        )
        customer_xml = "".join(
            [
                f"<Customer{attributes}>",
                make_parent(
                    "Name",
                    self.element("C_L_NAME", *LAST_NAMES),
                    self.element("C_F_NAME", "Al"),
                ),
                make_parent(
                    "Address",
                    self.element("C_ADLINE1", *STREETS),
                    self.element("C_ZIPCODE", "00123"),
                ),
                make_parent(
                    "ContactInfo",
                    self.element("C_PRIM_EMAIL", *emails),
                    self.element("C_ALT_EMAIL", *emails),
                    *phones,
                ),
                make_parent(
                    "TaxInfo",
                    self.element("C_LCL_TX_ID", "L1", "L2", "L9"),
                    self.element("C_NAT_TX_ID", "N1"),
                ),
                *accounts,
                "</Customer>",
            ]
        )
        return self.some(
            *[customer_xml] * 9, customer_xml[: len(customer_xml) // 2], "<Customer/>"
        )

    def customer_actions(self) -> list[tuple]:
        action_types = (
            ["NEW"] * 4
            + ["UPDCUST", "UPDACCT"] * 3
            + ["ADDACCT", "INACT", "CLOSEACCT", "OTHER"]
        )
        return [
            (
                seq_no,
                self.choice(action_types),
                self.moment(),
                self.choice(CUSTOMERS[:-2]),
                self.some(*ACCOUNTS[:-2]),
            )
            + (self.some(1, 2, 3, 4, 5, 99), self.body())
            for seq_no in self.sample(range(1000), 150)
        ]

    def change_records(self) -> list[dict]:
        return [
            {
                "seq_no": seq_no,
                "batch_no": self.choice([2, 2, 4]),
                "feed": self.choice(["Customer", "Account"]),
                "cdc_flag": self.choice("IU"),
                "c_id": self.choice(CUSTOMERS[:12] + CUSTOMERS[-3:]),
                "st_id": self.some("ACTV", "ACTV", "INAC", "ODD"),
                "ca_id": self.some(*ACCOUNTS[:12], ACCOUNTS[-1]),
                "ca_b_id": self.some(1, 2, 3, 99),
                "ca_name": self.some("", "Pension"),
                "ca_tax_st": self.some(0, 5),
                "c_l_name": self.some("", *LAST_NAMES),
                "c_f_name": self.some("Al"),
                "c_gndr": self.some("", "m", "?"),
                "c_tier": self.some(0, 1, 3, 4),
                "c_dob": self.some(
                    *map(parse_date, ["1922-06-29", "1922-06-30", "2022-07-01"])
                ),
                "c_adline1": self.some(*STREETS),
                "c_zipcode": self.some("00123"),
                "c_lcl_tx_id": self.some("", "L1"),
                **{
                    phone: self.some(
                        {part: self.some("", "12") for part in PHONE_PARTS}
                    )
                    for phone in PHONES
                },
            }
            for seq_no in self.sample(range(1000), 110)
        ]

    def news_line(self) -> str:
        company_names = ["Acme", "Acme", "ACME", "Société", "12", ""]
        company_ids = ["0000000001", "0000000001", "0000000002", "3", "0000000012"]
        options_by_field = {
            "name": company_names,
            "company_id": [*company_ids, "x4"],
            "company_ref": [*company_ids, *company_names, "9" * 25],
            "symbol": [*SYMBOLS[:-1], ""],
            "status_code": ["ACTV", "INAC"],
            "industry_code": ["AA", "BB", "CC", "DD", "ZZ"],
            "sp_rating": ["AAA", "BBB-", "BB+", "D", "aa", "AAA+", ""],
            "dividend": ["1.25", "0.00", "0.05", "n/a"],
            "fi_year": ["2020", "2021", "2021", "2022", ""],
            "fi_quarter": list("123445"),
            "basic_eps": [
                "1.00",
                "-1.00",
                "0.00",
                "0.01",
                "0.80",
                "-1.60",
                "n/a",
                "123456789012",
            ],
        }
        defaults_by_type = {
            "date": ["20200229", "20210229", "2020011", ""],
            "string": ["née", ""],
        }
        record_type, fields = self.choice(
            [
                ("CMP", newswire.COMPANY_FIELDS),
                ("SEC", newswire.SECURITY_FIELDS),
                *[("FIN", newswire.FINANCIAL_FIELDS)] * 3,
            ]
        )
        padded_values = (
            self.choice(
                options_by_field.get(name)
                or defaults_by_type.get(data_type, ["12", "-7", ""])
            ).ljust(width)
            for name, width, data_type in fields
        )
        posted_at = self.choice(
            [f"{self.moment():%Y%m%d-%H%M%S}"] * 15 + ["20211301-000000"]
        )
        line = posted_at + record_type + "".join(padded_values)
        return self.choice(
            [line] * 12 + [line.rstrip(), line[:70], "", posted_at + "MSG"]
        )

    def finwire_lines(self) -> list[tuple]:
        lines = [self.news_line() for _ in range(240)]
        return [
            (seq_no, f"FINWIRE2021Q{self.choice('123')}", line)
            for seq_no, line in enumerate(lines + lines[:20])
        ]

    def prospects(self) -> list[dict]:
        options = {
            "last_name": LAST_NAMES,
            "first_name": ["Al", "AL", "A"],
            "gender": ["f", "F", "x", ""],
            "address_line1": STREETS,
            "postal_code": ["00123"],
            "state": ["NA"],
            "employer": ['"Big", Inc.', "back\\slash", "#1", "e" * 31],
            "income": [0, 49_999, 50_000, 200_000, 200_001, -5],
            "net_worth": [0, 99_999, 100_000, 1_000_000, 1_000_001],
            "age": [0, 24, 25, 45, 46],
            "credit_rating": [0, 599, 600],
            "number_cars": [3, 4],
            "number_children": [3, 4],
            "number_credit_cards": [5, 6, 7, 8],
            "marital_status": ["M", "?"],
        }
        rows = []
        for i in range(60):
            prospect = {
                "agency_id": f"P{i}",
                **{name: self.some(*choices) for name, choices in options.items()},
            }
            for batch_no in BATCH_DATES:
                changed_column = self.choice(list(options))
                prospect = {
                    **prospect,
                    "batch_no": batch_no,
                    changed_column: self.some(*options[changed_column]),
                }
                rows += [prospect] * self.choice([0, 1, 1, 1, 2])
        return rows

    def trades(self) -> list[tuple]:
        def random_fee() -> Decimal | None:
            return self.amount("0.00", "0.00", "0.00", "0.00", "0.50", "20.00", "20.01")

        return self.delivered(
            260,
            lambda: (
                *(
                    self.choice(TRADES),
                    self.moment(),
                    self.choice(["PNDG", "SBMT", "CNCL", "CMPT", "CMPT", "CMPT"]),
                ),
                *(
                    self.choice(["TMB", "TMS", "TLB", "TZZ"]),
                    self.some("0", "1", "y"),
                    self.choice(SYMBOLS),
                ),
                *(
                    self.choice([1, 1, 2, 2, -3, 2**31 - 1]),
                    self.price(),
                    self.choice(ACCOUNTS),
                ),
                *(
                    self.some(" Zoë ", "a|b", '"quoted" name', "", "n" * 65),
                    self.price(),
                    random_fee(),
                    random_fee(),
                    random_fee(),
                ),
            ),
        )

    def trade_history(self) -> list[tuple]:
        statuses = ["PNDG", "SBMT", "CMPT", "CNCL", "ODD"]
        return [
            (seq_no, self.choice([*TRADES, 9]), self.moment(), self.choice(statuses))
            for seq_no in range(220)
        ]

    def holding_history(self) -> list[tuple]:
        quantities = [0, 0, 5, 10, -5, -(2**31)]
        return self.delivered(
            150,
            lambda: (
                self.choice([*TRADES, 9]),
                self.choice(TRADES),
                self.choice(quantities),
                self.choice(quantities),
            ),
        )

    def cash_transactions(self) -> list[tuple]:
        amounts = [
            "10.00",
            "-10.00",
            "-10.00",
            "20.00",
            "-20.00",
            "-11.00",
            "0.00",
            "-0.01",
        ]
        return self.delivered(
            500,
            lambda: (
                self.choice(ACCOUNTS),
                self.moment(),
                self.amount(*amounts),
                self.some('a|"b'),
            ),
        )

    def daily_market(self) -> list[tuple]:
        return self.delivered(
            260,
            lambda: (
                parse_date(self.choice(DAYS)),
                self.choice(SYMBOLS),
                self.price(),
                self.price(),
                self.price(),
                self.some(5),
            ),
        )

    def watch_history(self) -> list[tuple]:
        actions = ["ACTV", "ACTV", "ACTV", "CNCL", "CNCL", "actv"]
        return self.delivered(
            320,
            lambda: (
                self.choice(CUSTOMERS),
                self.choice(SYMBOLS),
                self.moment(),
                self.choice(actions),
            ),
        )


def write_edge_case_feeds(output_dir: Path, seed: int = 1) -> str:
    """Write every staged table as Parquet, with rows in random order, and return the output directory."""
    generator = _FeedGenerator(seed)
    for table_name, schema in STAGED_TABLES.items():
        rows = getattr(generator, table_name)()
        generator.shuffle(rows)
        pyarrow.parquet.write_table(
            make_arrow_table(schema, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
