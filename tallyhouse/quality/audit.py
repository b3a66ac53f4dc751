"""Control totals: count the received records and reconcile them with the totals declared by the sources.

Totals are rows of ``batch_no``, ``data_set``, ``attribute`` and ``total``. Data set and
attribute names match those in the source systems' audit files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.people import match_key
from tallyhouse.operators.relational import aggregate, project, union_all
from tallyhouse.quality.alerts import (
    DOB_TOO_OLD,
    DOB_IN_FUTURE,
    VALID_TIERS,
    extract_action_alert_fields,
    extract_change_alert_fields,
)
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.newswire import POSTED_AT, RECORD_TYPE
from tallyhouse.warehouse.brokers import IS_BROKER

# The data set under which each control total is declared.
DATA_SETS = {
    **dict.fromkeys(
        ("C_NEW", "C_UPDCUST", "C_INACT", "C_DOB_TO", "C_DOB_TY", "C_TIER_INV"),
        "DimCustomer",
    ),
    **dict.fromkeys(("CA_ADDACCT", "CA_UPDACCT", "CA_CLOSEACCT"), "DimAccount"),
    **dict.fromkeys(("P_RECORDS", "P_NEW", "P_C_MATCHING"), "Prospect"),
    **dict.fromkeys(("WH_RECORDS", "WH_ACTIVE"), "FactWatches"),
    "DM_RECORDS": "FactMarketHistory",
    "HR_BROKERS": "DimBroker",
    "FW_CMP": "DimCompany",
    "FW_SEC": "DimSecurity",
    "FW_FIN": "Financial",
}

# The filter condition for each control total of the customer and account feeds.
_ACTION_TOTALS = {
    attribute: f"action_type = '{attribute.partition('_')[2]}'"
    for attribute in (
        "C_NEW",
        "C_UPDCUST",
        "C_INACT",
        "CA_ADDACCT",
        "CA_UPDACCT",
        "CA_CLOSEACCT",
    )
}
_CUSTOMER_CHANGE_TOTALS = {
    "C_NEW": "cdc_flag = 'I'",
    "C_UPDCUST": "cdc_flag = 'U' AND st_id IS DISTINCT FROM 'INAC'",
    "C_INACT": "st_id = 'INAC'",
}
_ACCOUNT_CHANGE_TOTALS = {
    "CA_ADDACCT": "cdc_flag = 'I'",
    "CA_UPDACCT": "cdc_flag = 'U' AND st_id = 'ACTV'",
    "CA_CLOSEACCT": "cdc_flag = 'U' AND st_id = 'INAC'",
}
_INVALID_VALUE_TOTALS = {
    "C_TIER_INV": f"coalesce(tier NOT IN {VALID_TIERS}, action_type IS DISTINCT FROM 'UPDCUST')",
    "C_DOB_TO": DOB_TOO_OLD,
    "C_DOB_TY": DOB_IN_FUTURE,
}

_NEWS_RECORD_TYPES = ("CMP", "SEC", "FIN")
_CONTROL_TOTAL_KEY = ["batch_no", "data_set", "attribute"]


def count_customer_feeds(
    batches: DataFrame,
    actions: DataFrame,
    customer_changes: DataFrame,
    account_changes: DataFrame,
) -> DataFrame:
    """Compute per-batch control totals for the customer and account feeds. ``batches`` must include ``batch_date``.

    Unlike the tier alert, the invalid tier count includes missing tiers, unless an UPDCUST action omitted the field.
    """
    alert_fields = union_all(
        [
            extract_action_alert_fields(actions),
            extract_change_alert_fields(customer_changes),
        ]
    )
    return _compute_control_totals(
        batches,
        [
            (actions, _ACTION_TOTALS),
            (customer_changes, _CUSTOMER_CHANGE_TOTALS),
            (account_changes, _ACCOUNT_CHANGE_TOTALS),
            (
                alert_fields.join(batches.hint("broadcast"), "batch_no"),
                _INVALID_VALUE_TOTALS,
            ),
        ],
    )


def count_other_feeds(
    batches: DataFrame,
    employees: DataFrame,
    news: DataFrame,
    quotes: DataFrame,
    watch_events: DataFrame,
) -> DataFrame:
    """Compute control totals for the employee, news, quote and watch feeds."""
    return _compute_control_totals(
        batches,
        [
            (employees, {"HR_BROKERS": IS_BROKER}),
            (
                news,
                {
                    f"FW_{record_type}": f"{RECORD_TYPE} = '{record_type}'"
                    for record_type in _NEWS_RECORD_TYPES
                },
            ),
            (quotes, {"DM_RECORDS": "true"}),
            (watch_events, {"WH_RECORDS": "true", "WH_ACTIVE": "w_action = 'ACTV'"}),
        ],
    )


def count_prospects(
    batches: DataFrame, prospects: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each batch's prospect rows, new prospects, and prospects who had been active customers by that batch."""
    active_customers = project(
        customers.filter("status = 'ACTIVE'"), "batch_no", match_key=match_key()
    )
    first_active_batches = aggregate(
        active_customers, ["match_key"], active_since="min(batch_no)"
    )
    prospect_counts = aggregate(
        project(prospects, "batch_no", "agency_id", match_key=match_key()),
        ["batch_no", "match_key"],
        weight="count(DISTINCT agency_id)",
    )
    return _compute_control_totals(
        batches,
        [
            (prospects, {"P_RECORDS": "true"}),
            (
                aggregate(prospects, ["agency_id"], batch_no="min(batch_no)"),
                {"P_NEW": "true"},
            ),
            (
                prospect_counts.join(first_active_batches, "match_key"),
                {"P_C_MATCHING": "active_since <= batch_no"},
            ),
        ],
    )


def count_news_files(lines: DataFrame) -> DataFrame:
    """Count each news file's records by type, along with its invalid and duplicate lines."""
    line_counts = aggregate(lines, ["file_name", "line"], copies="count(*)")

    def count_lines_expr(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    return aggregate(
        line_counts,
        ["file_name"],
        line_count="sum(copies)",
        **{
            f"fw_{record_type.lower()}": count_lines_expr(
                f"{RECORD_TYPE} = '{record_type}'"
            )
            for record_type in _NEWS_RECORD_TYPES
        },
        other_lines=count_lines_expr(f"{RECORD_TYPE} NOT IN {_NEWS_RECORD_TYPES}"),
        bad_time_lines=count_lines_expr(
            f"{RECORD_TYPE} IN {_NEWS_RECORD_TYPES} AND {POSTED_AT} IS NULL"
        ),
        repeated_lines="sum(copies - 1)",
    )


def reconcile(audit: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare declared totals with counted totals, ignoring placeholder entries in the audit files."""
    declared_totals = audit.dropna(subset=[*_CONTROL_TOTAL_KEY, "int_value"]).filter(
        "NOT (endswith(attribute, '_DUP') OR endswith(attribute, '_ID_HIST'))"
    )
    combined = union_all(
        [project(declared_totals, *_CONTROL_TOTAL_KEY, "int_value"), totals]
    )
    return project(
        aggregate(
            combined,
            _CONTROL_TOTAL_KEY,
            declared="sum(int_value)",
            counted="sum(total)",
        ),
        "*",
        difference="counted - declared",
        outcome="""CASE WHEN declared IS NULL THEN 'not_declared' WHEN counted IS NULL THEN 'not_counted'
                        WHEN counted = declared THEN 'match' ELSE 'mismatch' END""",
    )


def _compute_control_totals(
    batches: DataFrame, count_specs: Iterable[tuple[DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Count the rows matching each attribute's condition, returning 0 for batches with no matches.

    Inputs without ``batch_no`` belong to the historical batch. An optional ``weight`` column multiplies a row's count.
    """
    counts, expected_in_every_batch = [], {}
    for df, conditions in count_specs:
        has_batch_no = "batch_no" in df.columns
        weight = "weight" if "weight" in df.columns else "1"
        batched_df = (
            df if has_batch_no else project(df, "*", batch_no=str(HISTORICAL_BATCH))
        )
        sums = aggregate(
            batched_df,
            ["batch_no"],
            **{
                name: f"sum(if({condition}, {weight}, 0))"
                for name, condition in conditions.items()
            },
        )
        counts.append(sums.unpivot("batch_no", list(conditions), "attribute", "total"))
        expected_in_every_batch.update(
            {
                name: has_batch_no or expected_in_every_batch.get(name, False)
                for name in conditions
            }
        )

    stack_args = ", ".join(
        f"'{DATA_SETS[name]}', '{name}', {every_batch}"
        for name, every_batch in expected_in_every_batch.items()
    )
    batch_attributes = batches.selectExpr(
        "batch_no",
        f"stack({len(expected_in_every_batch)}, {stack_args}) AS (data_set, attribute, in_every_batch)",
    )
    expected_keys = batch_attributes.filter(
        f"in_every_batch OR batch_no = {HISTORICAL_BATCH}"
    )
    return aggregate(
        expected_keys.join(union_all(counts), ["batch_no", "attribute"], "left"),
        _CONTROL_TOTAL_KEY,
        total="coalesce(sum(total), 0)",
    )
