"""Tests for extracting person identifiers from rejected records. All records are synthetic and deliberately malformed."""

from __future__ import annotations

from tallyhouse.sources.rejects import with_person_identifiers
from tests.helpers import make_df, values

CASES = [
    (
        "CustomerMgmt.xml",
        ' ActionTS="soon"><Customer C_TAX_ID="9" C_ID="017"><Name>',
        (17, None, None),
    ),
    (
        "CustomerMgmt.xml",
        " ActionType='NEW'\nC_ID = '-4'><Account CA_ID='5'/>",
        (-4, None, None),
    ),
    ("CustomerMgmt.xml", ' ActionType="NEW"><Customer C_ID="12', (None, None, None)),
    ("Customer.txt", 'U|"a|b"|"23"|T1|cut off', (23, None, None)),
    ("Customer.txt", "U|1|24" + "|surplus" * 60, (24, None, None)),
    ("Customer.txt", "U|1|99999999999999999999|T1", (None, None, None)),
    ("Customer.txt", None, (None, None, None)),
    ("Prospect.csv", 'A7,"Ode, ""Al""",Al', (None, "A7", 'Ode, "Al"')),
    ("Prospect.csv", "", (None, None, None)),
    ("Trade.txt", "U|1|23|cut,off", (None, None, None)),
]


def test_extracts_ids_and_names_found_in_expected_positions(spark):
    rows = [
        (line_no, file_name, record)
        for line_no, (file_name, record, _) in enumerate(CASES)
    ]
    result_df = with_person_identifiers(
        make_df(spark, "line_no bigint, file_name string, record string", rows)
    )
    assert values(result_df, "customer_id", "agency_id", "last_name", by="line_no") == [
        case[-1] for case in CASES
    ]
