"""Reader and parser for the XML log of customer and account actions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import empty_to_null, to_number
from tallyhouse.functions.people import format_phone
from tallyhouse.operators.relational import with_columns, project
from tallyhouse.operators.sizing import repartition_for_compute
from tallyhouse.sources.action_text import read_records
from tallyhouse.sources.delimited import ParseResult

# Path of each field relative to the Customer element; a leading underscore marks an attribute.
FIELD_PATHS = {
    "tax_id": "_C_TAX_ID",
    "gender": "_C_GNDR",
    "tier": "_C_TIER",
    "dob": "_C_DOB",
    "last_name": "Name/C_L_NAME",
    "first_name": "Name/C_F_NAME",
    "middle_initial": "Name/C_M_NAME",
    "address_line1": "Address/C_ADLINE1",
    "address_line2": "Address/C_ADLINE2",
    "postal_code": "Address/C_ZIPCODE",
    "city": "Address/C_CITY",
    "state_prov": "Address/C_STATE_PROV",
    "country": "Address/C_CTRY",
    "email1": "ContactInfo/C_PRIM_EMAIL",
    "email2": "ContactInfo/C_ALT_EMAIL",
    "phone1": "ContactInfo/C_PHONE_1",
    "phone2": "ContactInfo/C_PHONE_2",
    "phone3": "ContactInfo/C_PHONE_3",
    "national_tax_code": "TaxInfo/C_NAT_TX_ID",
    "local_tax_code": "TaxInfo/C_LCL_TX_ID",
    "account_desc": "Account/CA_NAME",
    "tax_status": "Account/_CA_TAX_ST",
}
_PHONE_FIELDS = ("phone1", "phone2", "phone3")
_PHONE_ELEMENTS = ("C_CTRY_CODE", "C_AREA_CODE", "C_LOCAL", "C_EXT")
_ID_PATHS = {"c_id": "_C_ID", "ca_id": "Account/_CA_ID", "ca_b_id": "Account/CA_B_ID"}

# Sentinel for an empty or unparseable broker ID. It matches no broker, so it clears the previous value.
NO_BROKER = -1


def with_action_fields(
    actions: DataFrame, fields: Sequence[str] = tuple(FIELD_PATHS)
) -> DataFrame:
    """Replace each action's XML ``body`` with a ``well_formed`` flag and the requested fields.

    A field is null if absent and '' if empty, because an update keeps absent fields and clears empty
    ones. If an element repeats, the first occurrence is used. A body that is not exactly one well-formed
    Customer element yields null fields. Requesting fewer fields lets the parser skip the rest.
    """
    passthrough_columns = [column for column in actions.columns if column != "body"]
    paths = [path for field in fields for path in _get_field_paths(field)]
    parsed_df = _with_customer_element(repartition_for_compute(actions), paths)
    return project(
        parsed_df,
        *passthrough_columns,
        well_formed="_customer IS NOT NULL",
        **{field: _field_expr(field) for field in fields},
    )


def read_action_log(spark: SparkSession, paths: Sequence[str]) -> ParseResult:
    """Read XML files into one row per action, with its type, timestamp, IDs and raw ``body``.

    Actions may have any namespace prefix, and those inside XML comments are ignored. The IDs may be
    attributes of the action or nested in its Customer element.
    """
    staged_df = read_records(spark, paths, _parse_actions)
    return ParseResult(
        project(
            staged_df.filter("record IS NULL"),
            "line_no AS action_no",
            "action_type",
            "action_ts",
            *_ID_PATHS,
            "body",
        ),
        project(
            staged_df.filter("record IS NOT NULL"), "file_name", "line_no", "record"
        ),
    )


def _parse_actions(records: DataFrame) -> DataFrame:
    """Add each action's type, timestamp, IDs and body. The raw ``record`` is kept only for invalid actions."""
    split_df = project(
        records,
        "*",
        _tag="substring_index(record, '>', 1)",
        _content="if(endswith(substring_index(record, '>', 1), '/'), NULL, substring(record, instr(record, '>') + 1))",
    )

    def attribute_expr(name: str) -> str:
        return empty_to_null(
            rf"regexp_extract(_tag, r'\s{name}\s*=\s*[\x22\x27]([^\x22\x27]*)', 1)"
        )

    def raw_id_expr(column: str) -> str:
        return f"coalesce({attribute_expr(column.upper())}, {_path_value_expr(_ID_PATHS[column])})"

    with_body_df = project(
        split_df, "*", body=f"if({attribute_expr('C_ID')} IS NULL, _content, NULL)"
    )
    actions = project(
        _with_customer_element(with_body_df, _ID_PATHS.values()),
        *records.columns,
        action_type=attribute_expr("ActionType"),
        action_ts=f"try_cast({attribute_expr('ActionTS')} AS timestamp_ntz)",
        c_id=to_number(raw_id_expr("c_id"), "bigint"),
        ca_id=to_number(raw_id_expr("ca_id"), "bigint"),
        ca_b_id=f"nvl2({raw_id_expr('ca_b_id')}, coalesce({to_number(raw_id_expr('ca_b_id'), 'bigint')}, {NO_BROKER}), NULL)",
        body="_content",
    )
    return with_columns(
        actions,
        record="if(action_type IS NULL OR action_ts IS NULL OR c_id IS NULL, record, NULL)",
    )


def _with_customer_element(actions: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Add ``_customer``, the parsed Customer element, or null if the body contains anything else.

    The parser stops at the end of the root element and ignores its name, so the body is wrapped in a
    synthetic root to expose extra elements and text. The root's name includes a hash of the body, so
    a closing tag in the body cannot terminate it.
    """
    schema = f"Customer array<{_build_element_schema(paths)}>, xs_any array<string>, _VALUE array<string>, _broken string"
    root_tag = "'body-' || hex(xxhash64(body))"
    document = rf"concat('<', {root_tag}, '>', regexp_replace(body, r'\A<\?xml\s[^>]*\?>', ''), '</', {root_tag}, '>')"
    options = "map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '_broken')"
    parsed_df = project(
        actions, "*", _xml=f"from_xml({document}, '{schema}', {options})"
    )
    is_single_customer = """_xml._broken IS NULL AND _xml.xs_any IS NULL AND _xml._VALUE IS NULL
               AND size(_xml.Customer) = 1 AND contains(body, '<Customer')"""
    return project(
        parsed_df,
        *actions.columns,
        _customer=f"CASE WHEN {is_single_customer} THEN get(_xml.Customer, 0) END",
    )


def _build_element_schema(paths: Iterable[str]) -> str:
    """Build the struct DDL for the given paths. Elements are typed as arrays, since any of them may repeat."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition("/")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    struct_fields = (
        (
            f"{name}:string"
            if name.startswith("_")
            else f"{name}:array<{_build_element_schema(subpaths) if subpaths else 'string'}>"
        )
        for name, subpaths in children.items()
    )
    return f"struct<{','.join(struct_fields)}>"


def _get_field_paths(field: str) -> list[str]:
    path = FIELD_PATHS[field]
    return (
        [f"{path}/{element}" for element in _PHONE_ELEMENTS]
        if field in _PHONE_FIELDS
        else [path]
    )


def _path_value_expr(path: str) -> str:
    expr = "_customer"
    for name in path.split("/"):
        expr = f"{expr}.{name}" if name.startswith("_") else f"get({expr}.{name}, 0)"
    return expr


def _field_expr(field: str) -> str:
    value_exprs = [_path_value_expr(path) for path in _get_field_paths(field)]
    if field not in _PHONE_FIELDS:
        return value_exprs[0]
    # ContactInfo replaces all three phone numbers, so one that is missing from it has been deleted.
    return f"CASE WHEN {_path_value_expr('ContactInfo')} IS NOT NULL THEN {format_phone(*value_exprs)} END"
