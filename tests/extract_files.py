"""Three small, hand-written batches of extract files. All data is fictitious."""

from __future__ import annotations

from pathlib import Path

from tallyhouse.sources import newswire
from tallyhouse.sources.feeds import DELIMITED_FEEDS


def news_line(posted_date: str, record_type: str, fields, **field_values: str) -> str:
    return (
        f"{posted_date}-120000{record_type}"
        + "".join(
            field_values.get(name, "").ljust(width) for name, width, _ in fields
        ).rstrip()
    )


def _make_filing_line(year: str, quarter: str, eps: str) -> str:
    field_values = {
        "fi_year": year,
        "fi_quarter": quarter,
        "basic_eps": eps,
        "company_ref": "0000000042",
    }
    return news_line("20160401", "FIN", newswire.FINANCIAL_FIELDS, **field_values)


_ACTIONS_XML = """<?xml version="1.0" encoding="UTF-8"?>
<crm:Actions xmlns:crm="urn:example">
  <crm:Action ActionType="NEW" ActionTS="2016-05-01T08:00:00">
    <Customer C_ID="1" C_TAX_ID="T1" C_GNDR="f" C_TIER="7" C_DOB="1917-07-06">
      <Name><C_L_NAME>Ode</C_L_NAME><C_F_NAME>Al</C_F_NAME></Name>
      <Address><C_ADLINE1>1 Elm Way</C_ADLINE1><C_ZIPCODE>00123</C_ZIPCODE></Address>
      <ContactInfo><C_PRIM_EMAIL>al@mail.example</C_PRIM_EMAIL></ContactInfo>
      <TaxInfo><C_NAT_TX_ID>N1</C_NAT_TX_ID></TaxInfo>
      <Account CA_ID="10" CA_TAX_ST="1"><CA_B_ID>5</CA_B_ID><CA_NAME>Savings</CA_NAME></Account>
    </Customer>
  </crm:Action>
  <crm:Action ActionType="UPDCUST" ActionTS="2016-05-03T08:00:00">
    <Customer C_ID="1"><ContactInfo><C_PRIM_EMAIL/></ContactInfo></Customer>
  </crm:Action>
  <crm:Action ActionType="UPDACCT" ActionTS="2016-05-04T08:00:00">
    <Customer C_ID="1"><Account CA_ID="10"><CA_B_ID/></Account></Customer>
  </crm:Action>
</crm:Actions>"""
_DAYS = (
    "2016-05-02",
    "2016-05-03",
    "2016-05-04",
    "2017-07-07",
    "2017-07-08",
    "2017-07-09",
)
_PROSPECT_TEMPLATE = (
    '{},{},Al,,f,1 ELM WAY,,00123,Town,NA,,,{},0,0,S,30,700,O,"Mills, Inc.",1,2000000'
)

BATCHES = {
    1: {
        "Date.txt": [
            f"{date.replace('-', '')}|{date}|d|1|y|1|q|1|m|1|w|1|d|1|f|1|f|false"
            for date in _DAYS
        ],
        "Time.txt": [
            f"09{minute}00|09:{minute}:00|9|h|{minute}|m|0|s|true|1"
            for minute in ("00", "05", "10")
        ],
        "Industry.txt": ["AA|Farms|S1"],
        "StatusType.txt": ["ACTV|On", "PNDG|Open", "CMPT|Done"],
        "TaxRate.txt": ["N1|National|0.25", "broken"],
        "TradeType.txt": ["TLB|Buy later|0|0"],
        "FINWIRE2016Q1_audit.csv": [
            "DataSet, BatchID ,Date , Attribute , Value, DValue",
            "DimCompany,1,,FW_CMP,1,",
        ],
        "HR.csv": ["5,,Bo,Ker,,314,North,007,", "6,5,Cy,Lerk,,1,North,008,"],
        "CustomerMgmt.xml": [_ACTIONS_XML],
        "FINWIRE2016Q1": [
            news_line(
                "20160101",
                "CMP",
                newswire.COMPANY_FIELDS,
                name="Acme",
                company_id="0000000042",
                sp_rating="ZZ",
            ),
            news_line(
                "20160102",
                "SEC",
                newswire.SECURITY_FIELDS,
                symbol="AB",
                dividend="1.25",
                company_ref="Acme",
            ),
            news_line("20161302", "SEC", newswire.SECURITY_FIELDS, symbol="CD"),
        ],
        "FINWIRE2016Q2": [
            _make_filing_line("2015", "2", "1.00"),
            _make_filing_line("2016", "1", "1.50"),
            _make_filing_line("2016", "2", "9.00"),
        ],
        "Prospect.csv": [
            _PROSPECT_TEMPLATE.format(*prospect)
            for prospect in (("A", "ODE", 0), ("B", "Bee", 60000), ("C", "Cee", 0))
        ],
        "Trade.txt": [
            "100|2016-05-02 09:10:00|CMPT|TLB|1|AB|2|10.00|10|Al|10.00|20.00|20.01|0.00",
            "101|2016-05-04 09:00:00|PNDG|TLB|0|AB|2|10.00|10|Al||||",
            "102|cut off",
        ],
        "TradeHistory.txt": [
            "100|2016-05-02 09:00:00|PNDG",
            "100|2016-05-02 09:05:00|SBMT",
            "100|2016-05-02 09:10:00|CMPT",
            "101|2016-05-04 09:00:00|PNDG",
        ],
        "HoldingHistory.txt": ["100|100|0|2"],
        "CashTransaction.txt": [
            f"10|2016-05-0{day} 10:00:00|{amount}|x"
            for day, amount in ((2, 100), (3, -30), (4, 5))
        ],
        "DailyMarket.txt": [
            "2016-05-02|AB|50.00|55.00|45.00|9",
            "2017-07-07|AB|50.00|60.00|49.00|9",
        ],
        "WatchHistory.txt": [
            "1|AB|2016-05-02 10:00:00|ACTV",
            "1|AB|2016-05-03 10:00:00|CNCL",
            "1|AB|2016-05-04 10:00:00|ACTV",
        ],
        "BatchDate.txt": ["2017-07-07"],
    },
    2: {
        "Customer.txt": [
            "U|1|1|T1|INAC|Ode|Al||F|2|1980-01-01|1 Elm Way||00123||||1|415|5550100|"
            + "|" * 12
        ],
        "Account.txt": ["I|2|11|5|1|Pension|0|ACTV"],
        "Prospect.csv": [
            _PROSPECT_TEMPLATE.format(*prospect)
            for prospect in (("A", "ODE", 0), ("B", "Bee", 70000), ("D", "Dee", 0))
        ],
        "Trade.txt": [
            "U|1|101|2017-07-08 09:05:00|CMPT|TLB|0|AB|2|10.00|10|Al|11.00|1.00|1.00|0.00"
        ],
        "HoldingHistory.txt": ["I|1|100|101|2|0"],
        "CashTransaction.txt": ["I|1|10|2017-07-08 10:00:00|1.00|x", "I|2|no account"],
        "DailyMarket.txt": ["I|1|2017-07-08|AB|50.00|51.00|48.00|9"],
        "WatchHistory.txt": ["I|1|1|AB|2017-07-08 10:00:00|CNCL"],
        "BatchDate.txt": ["2017-07-08"],
    },
    3: {
        **{feed.file_name: [] for feed in DELIMITED_FEEDS.values()},
        "BatchDate.txt": ["2017-07-09"],
    },
}


def deliver(landing_dir: Path, batch_no: int) -> str:
    """Write a batch's extract files, with BatchDate.txt last, and return the batch directory."""
    batch_dir = landing_dir / f"Batch{batch_no}"
    batch_dir.mkdir(parents=True)
    for file_name, lines in BATCHES[batch_no].items():
        (batch_dir / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(batch_dir)
