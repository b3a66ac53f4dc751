"""Tests for the source readers. All personal data and malformed records in these inputs are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from tallyhouse.layout import parse_layout
from tallyhouse.session import with_settings
from tallyhouse.sources.actions import read_action_log, with_action_fields
from tallyhouse.sources.delimited import read_delimited, read_lines
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.sources.feeds import DelimitedFeed, Dialect
from tests.helpers import make_df, moment, values

COLUMNS = parse_layout("id bigint, name string, amount decimal(8,2), at timestamp_ntz")
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "10",
}


def _write_file(directory, name: str, text: str) -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def test_handles_missing_empty_and_malformed_xml(spark):
    def make_customer_xml(name_xml: str) -> str:
        return f"<Customer><Name>{name_xml}</Name></Customer>"

    valid_cases = {
        "<Customer/>": None,
        make_customer_xml("<C_L_NAME/>"): "",
        make_customer_xml(
            "<C_L_NAME> a &amp; &#233;<![CDATA[<b>]]> </C_L_NAME>"
        ): " a & é<b> ",
        make_customer_xml(
            "<C_L_NAME>null</C_L_NAME><C_L_NAME>second</C_L_NAME>"
        ): "null",
        "<Customer><Name/><Name><C_L_NAME>second</C_L_NAME></Name></Customer>": None,
        "<Customer><Note><Name><C_L_NAME>nested</C_L_NAME></Name></Note></Customer>": None,
        '<?xml version="1.0"?>\n'
        + make_customer_xml("<C_L_NAME>a</C_L_NAME>")
        + "<!-- end -->\n": "a",
    }
    valid_xml = make_customer_xml("<C_L_NAME>a</C_L_NAME>")
    malformed_cases = [
        None,
        "",
        "text",
        valid_xml[:-3],
        valid_xml + "x",
        valid_xml + valid_xml,
        valid_xml + "<Other/>",
        "<Other/>",
        "<customer/>",
    ]
    malformed_cases += [
        make_customer_xml("<C_L_NAME>&nbsp;</C_L_NAME>"),
        valid_xml + "</action-body>junk",
    ]
    parsed = with_action_fields(
        make_df(
            spark, "n int, body string", enumerate([*valid_cases, *malformed_cases])
        )
    )
    expected = [(True, name) for name in valid_cases.values()] + [(False, None)] * len(
        malformed_cases
    )
    assert values(parsed, "well_formed", "last_name", by="n") == expected


def test_contact_info_overwrites_all_phone_fields(spark):
    contact_xml = "<Customer><ContactInfo><C_PHONE_2><C_LOCAL>555</C_LOCAL></C_PHONE_2></ContactInfo></Customer>"
    bodies = ["<Customer/>", "<Customer><ContactInfo/></Customer>", contact_xml]
    parsed = with_action_fields(
        make_df(spark, "n int, body string", enumerate(bodies)), ["phone1", "phone2"]
    )
    assert values(parsed, "phone1", "phone2", by="n") == [
        (None, None),
        ("", ""),
        ("", "555"),
    ]


def test_xml_action_order_is_preserved_across_splits(spark, tmp_path):
    def make_action_with_accounts(customer_id: int) -> str:
        account_xml = f'<Account CA_ID="{customer_id + 100}"><CA_B_ID>7</CA_B_ID></Account><Account CA_ID="9"/>'
        customer_xml = f'<Customer C_ID="{customer_id}">{account_xml}</Customer>'
        return f'<x:Action\n ActionType="NEW" ActionTS="2021-03-14T02:30:00">\n {customer_xml}\n</x:Action>\n'

    edge_case_xml = "<x:Action ActionType='INACT' ActionTS='2021-04-01T00:00:00' C_ID='50'/><x:Action ActionType='NEW'><Custo"
    content = "".join(
        [
            *map(make_action_with_accounts, range(50)),
            edge_case_xml,
            make_action_with_accounts(51),
        ]
    )
    text = f'<?xml version="1.0"?>\n<x:Actions xmlns:x="urn:test">{content}</x:Actions>'
    with with_settings(spark, SMALL_SPLIT_SETTINGS):
        actions, rejects = read_action_log(
            spark, [_write_file(tmp_path, "log.xml", text)]
        )
    expected = [
        (
            (customer_id, None, None)
            if customer_id == 50
            else (customer_id, customer_id + 100, 7)
        )
        for customer_id in range(52)
    ]
    assert values(actions, "c_id", "ca_id", "ca_b_id", by="action_no") == expected
    assert values(actions, "action_ts")[0] == moment("2021-03-14 02:30:00")
    assert values(rejects, "file_name", "line_no", "record") == [
        ("log.xml", 52, "<x:Action ActionType='NEW'><Custo")
    ]


def _make_action_xml(customer_id: int, prefix: str = "", inner_xml: str = "") -> str:
    start_tag = f'<{prefix}Action ActionType="NEW" ActionTS="2021-01-01T00:00:00">'
    return f'{start_tag}<Customer C_ID="{customer_id}">{inner_xml}</Customer></{prefix}Action>\n'


def test_reads_part_files_in_numeric_order_with_any_namespace_prefix(spark, tmp_path):
    part_files = dict.fromkeys(range(3, 110), "") | {
        2: f"<!-- {'long prolog ' * 7000} --><a:Actions>{_make_action_xml(1, 'a:')}{_make_action_xml(2)}</a:Actions>",
        10: _make_action_xml(3, "b-2:")
        + _make_action_xml(4, "b-2:").replace("Action>", "Action >")
        + _make_action_xml(5),
        99_999: f'ype="NEW"><Customer/></Action>{_make_action_xml(6)}',
        100_000: _make_action_xml(7, "é:"),
    }
    for part_no, text in part_files.items():
        _write_file(tmp_path, f"part-{part_no}", text)
    actions, rejects = read_action_log(spark, [str(tmp_path)])
    assert values(actions, "c_id", by="action_no") == [1, 2, 3, 4, 5, 6, 7]
    assert values(rejects, "line_no", "record") == [(6, 'ype="NEW"><Customer/>')]


def test_ignores_commented_out_actions_and_false_delimiters(
    spark, tmp_path, tiny_tasks
):
    commented_actions = "".join(_make_action_xml(99, "x:") for _ in range(30))
    inner_xml_by_id = {
        2: "<LastAction>none</LastAction>",
        3: f"<!-- {_make_action_xml(99)} -->",
        4: f"<Note><![CDATA[<!-- {_make_action_xml(99)}]]></Note>",
        5: "<Note>--> Action> </Note>",
    }
    truncated_action = "<Action ActionType='NEW' ActionTS='2021-01-01T00:00:00' C_ID='6'><Customer><!-- cut</Action>"
    text = f"<!--{commented_actions}-->{_make_action_xml(1)}<!-- {_make_action_xml(99)} --> <!--{commented_actions}-->"
    text += "".join(
        _make_action_xml(customer_id, "x:", inner_xml)
        for customer_id, inner_xml in inner_xml_by_id.items()
    )
    text += f"{truncated_action}{_make_action_xml(7)}<Action></Action><!-- <Action C_ID='99'/> -->{_make_action_xml(8)}<!--{commented_actions}-->"
    with with_settings(spark, SMALL_SPLIT_SETTINGS):
        actions, rejects = read_action_log(
            spark, [_write_file(tmp_path, "log.xml", text)]
        )
    assert values(actions, "action_no", "c_id") == [
        *((n, n) for n in range(1, 8)),
        (9, 8),
    ]
    assert values(rejects, "line_no", "record") == [(8, "<Action>")]
    bodies = dict(values(actions, "c_id", "body"))
    assert all(
        bodies[customer_id]
        == f'<Customer C_ID="{customer_id}">{inner_xml_by_id[customer_id]}</Customer>'
        for customer_id in (2, 4, 5)
    )


def test_actions_round_trip_with_random_comments_and_false_delimiters(spark, tmp_path):
    rng, bodies = random.Random(9), []
    fragments = [
        "",
        "",
        "",
        "<LastAction>x</LastAction>",
        "<N>Action>\nAction></N>",
        "<!-- note -->",
    ]
    fragments += [f"<N><![CDATA[{_make_action_xml(99)}]]></N>"]
    for part_no in range(4):
        text = ""
        for inner_xml in rng.choices(fragments, k=40):
            text += _make_action_xml(len(bodies), "x:", inner_xml)
            text += rng.choice(
                [
                    "",
                    "",
                    "",
                    "<!-- remark -->",
                    f"<!--{_make_action_xml(99) * rng.randrange(1, 5)}-->",
                ]
            )
            bodies.append(f'<Customer C_ID="{len(bodies)}">{inner_xml}</Customer>')
        _write_file(
            tmp_path,
            f"part-{part_no}",
            f"<x:Actions>{text}</x:Actions>\n" if part_no % 2 else text,
        )
    with with_settings(spark, SMALL_SPLIT_SETTINGS):
        actions, rejects = read_action_log(spark, [str(tmp_path)])
    assert (
        values(actions, "action_no", "body") == list(enumerate(bodies, 1))
        and rejects.isEmpty()
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    line_counts = {"b": 400, "a": 3, "c": 150, "d": 0, "e": 1}
    paths = [
        _write_file(tmp_path, name, "".join(f"{name} {n}\r\n" for n in range(count)))
        for name, count in line_counts.items()
    ]
    with with_settings(spark, SMALL_SPLIT_SETTINGS):
        lines = read_lines(spark, paths)
    expected = [
        (name, f"{name} {n}")
        for name in sorted(line_counts)
        for n in range(line_counts[name])
    ]
    assert values(lines, "line_no", "file_name", "line") == [
        (line_no, *line) for line_no, line in enumerate(expected, 1)
    ]


def test_quoted_csv_preserves_string_values(spark, tmp_path):
    text = '\ufeff1,NA,,\r\n2, 007 ,,\r\n3,"a, ""b""",-1.50,2021-03-14 02:30:00.25\r\n'
    text += '4,"",,\r\n5,,,\r\n6,#c\\,"",""\r\n'
    records, rejects = read_delimited(
        spark,
        [_write_file(tmp_path, "a.csv", text)],
        DelimitedFeed("a.csv", COLUMNS, ("id",)),
    )
    assert values(records, "name", by="id") == [
        "NA",
        " 007 ",
        'a, "b"',
        "",
        None,
        "#c\\",
    ]
    assert values(records.filter("id = 3"), "amount", "at") == [
        (Decimal("-1.50"), moment("2021-03-14 02:30:00.25"))
    ]
    assert rejects.isEmpty()


def test_dialect_supports_sequence_numbers_and_escaped_line_breaks(spark, tmp_path):
    _write_file(
        tmp_path,
        "CashTransaction.txt",
        "907|1|2021-01-01 00:00:00||a%0D%0Ab %250A\r\n5|1|2021-01-02 00:00:00||\r\n",
    )
    _write_file(tmp_path, "FINWIRE2021Q1", "80|7|x%0A\r\nno number\r\n")
    extracts = ExtractFolder(
        spark, str(tmp_path), 1, Dialect(numbered=True, escaped=True)
    )
    assert values(extracts.feed("cash_transactions"), "seq_no", "ct_name") == [
        (5, None),
        (907, "a\r\nb %0A"),
    ]
    assert values(extracts.feed("finwire_lines"), "line_no", "line") == [
        (2, "no number"),
        (80, "7|x\n"),
    ]


@pytest.mark.parametrize("numbered", [False, True])
def test_malformed_lines_are_rejected_with_source_file_name(spark, tmp_path, numbered):
    malformed_lines = ["2|a|b||", "3|short", "4|a|n/a|", "x|a||", "|no id||"]
    path = _write_file(tmp_path, "a.txt", "\r\n".join(['1|"Zoë||', *malformed_lines]))
    records, rejects = read_delimited(
        spark,
        [path],
        DelimitedFeed("a.txt", COLUMNS, ("id",)),
        quoted=False,
        numbered=numbered,
    )
    assert values(records, "id", "name") == [(1, '"Zoë')]
    assert values(rejects, "file_name", "record") == [
        ("a.txt", line) for line in malformed_lines
    ]
