"""Reports on customers, prospects and staff."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.people import match_key
from tallyhouse.operators.graph import find_connected_components, resolve_hierarchy
from tallyhouse.operators.relational import aggregate, project, struct_expr
from tallyhouse.operators.scan import previous, with_running_aggregates
from tallyhouse.operators.similarity import find_single_edit_pairs
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.operators.versions import get_versions_as_of
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.brokers import IS_BROKER
from tallyhouse.warehouse.customers import ATTRIBUTES, TAX_CODE_COLUMNS

LOGGED_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in TAX_CODE_COLUMNS)
HOUSEHOLD_ATTRIBUTES = (
    "address_line1",
    "address_line2",
    "postal_code",
    "email1",
    "email2",
    "phone1",
    "phone2",
    "phone3",
)


def compute_attribute_changes(customers: DataFrame) -> DataFrame:
    """Return one row per customer version and changed attribute, with the old and new values as strings."""
    attributes = ("status", *LOGGED_ATTRIBUTES)
    attribute_struct = struct_expr(
        f"CAST({name} AS string) AS {name}" for name in attributes
    )
    versions = project(
        customers, "customer_id", "version", "effective_date", new=attribute_struct
    )
    version_pairs = with_running_aggregates(
        versions, ["customer_id"], ["version"], old=previous("new")
    ).filter("old IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', effective_date, old.{name}, new.{name}" for name in attributes
    )
    unpivoted = version_pairs.selectExpr(
        "customer_id",
        "version",
        f"stack({len(attributes)}, {stack_args}) AS (attribute, effective_date, old_value, new_value)",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def get_account_snapshot(
    accounts: DataFrame, customers: DataFrame, as_of_date: datetime.date
) -> DataFrame:
    """Return all accounts as of ``as_of_date``, each joined to its owner's version on that date."""
    account_versions = project(
        get_versions_as_of(accounts, f"DATE'{as_of_date}'"),
        "account_id",
        "version AS account_version",
        "status AS account_status",
        "broker_id",
        "tax_status",
        "customer_id",
    )
    owner_columns = {
        "customer_version": "version",
        "customer_status": "status",
        "tier": "tier",
        "state_prov": "state_prov",
    }
    owners = materialize_if_large(
        project(
            get_versions_as_of(customers, f"DATE'{as_of_date}'"),
            "customer_id",
            **owner_columns,
        )
    )
    return project(
        account_versions.join(owners, "customer_id", "left"),
        *account_versions.columns,
        *owner_columns,
    )


def find_fuzzy_matches(prospects: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair prospects that have no exact match among current customers with those at edit distance 1."""
    customer_keys = materialize(
        project(
            customers.filter("is_current"), "customer_id", right_text=match_key()
        ).filter("right_text <> ''")
    )
    prospect_keys = materialize(
        project(prospects, "agency_id", left_text=match_key())
        .filter("left_text <> ''")
        .distinct()
    )
    distinct_customer_keys = project(customer_keys, text="right_text").distinct()
    unmatched_keys = (
        project(prospect_keys, text="left_text")
        .distinct()
        .join(distinct_customer_keys.hint("merge"), "text", "left_anti")
    )
    pairs = find_single_edit_pairs(
        materialize_if_large(unmatched_keys),
        materialize_if_large(distinct_customer_keys),
    )
    return project(
        pairs.join(prospect_keys.hint("merge"), "left_text").join(
            customer_keys.hint("merge"), "right_text"
        ),
        "agency_id",
        "customer_id",
        edit="""CASE WHEN length(left_text) > length(right_text) THEN 'longer'
                     WHEN length(left_text) < length(right_text) THEN 'shorter' ELSE 'replaced' END""",
    )


def group_households(customers: DataFrame) -> DataFrame:
    """Group current customers into households: connected components over shared addresses, emails or phones."""
    address_key = "to_json(array(upper(address_line1), upper(coalesce(address_line2, '')), upper(postal_code)))"
    link_exprs = [
        f"if(address_line1 IS NULL OR postal_code IS NULL, NULL, {address_key})",
        *(f"'email ' || upper(email{number})" for number in (1, 2)),
        *(f"'phone ' || phone{number}" for number in (1, 2, 3)),
    ]
    nodes = materialize(
        project(
            customers.filter("is_current"),
            node="customer_id",
            links=f"array({', '.join(link_exprs)})",
        )
    )
    components = find_connected_components(
        project(nodes, "node", link="explode(links)").filter("link IS NOT NULL")
    )
    component_stats = aggregate(
        components, ["label"], lowest="min(node)", members="count(*)"
    )
    return project(
        nodes.join(
            components.join(materialize_if_large(component_stats), "label"),
            "node",
            "left",
        ),
        customer_id="node",
        household_id="coalesce(lowest, node)",
        household_size="coalesce(members, 1)",
    )


def build_management_hierarchy(employees: DataFrame) -> DataFrame:
    """Return each employee's top-level manager, depth, and counts of direct and indirect staff and brokers.

    Employees in or below a reporting cycle have no root and get nulls.
    """
    nodes = project(
        employees,
        node="employee_id",
        parent="manager_id",
        staff="1L",
        brokers=f"if({IS_BROKER}, 1L, 0L)",
    )
    hierarchy = resolve_hierarchy(nodes, ["staff", "brokers"]).join(
        project(nodes, "node", is_broker="brokers"), "node"
    )
    return project(
        hierarchy,
        employee_id="node",
        reaches_top="root IS NOT NULL",
        top_id="root",
        depth="depth",
        staff_below="nvl2(root, staff - 1, NULL)",
        brokers_below="nvl2(root, brokers - is_broker, NULL)",
    )
