"""The SCD Type 2 account dimension, built from partial XML updates and extended by full-row change records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import date_of
from tallyhouse.functions.parsing import empty_to_null, to_number
from tallyhouse.functions.people import activity_status
from tallyhouse.operators.joins import period_join, many_to_many_join
from tallyhouse.operators.keys import with_surrogate_keys
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.scan import forward_fill, running_min
from tallyhouse.operators.sizing import (
    is_small,
    materialize_if_large,
    repartition_for_compute,
)
from tallyhouse.operators.versions import (
    OPEN_END_DATE,
    build_history,
    join_current_version,
    find_long_histories,
)
from tallyhouse.sources.actions import with_action_fields

IS_ACCOUNT_ACTION = (
    "action_type IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') AND ca_id IS NOT NULL"
)
_XML_FIELDS = ("account_desc", "tax_status")
_ACCOUNTS_PER_PART = 200

# Columns that a fact row copies from the account version it references.
ACCOUNT_REF_COLUMNS = (
    "sk_account_id",
    "version AS account_version",
    "sk_customer_id",
    "customer_id",
    "customer_version",
)


def extract_account_patches(actions: DataFrame, *, described: bool = True) -> DataFrame:
    """Extract a partial update from each account action, with XML fields as raw text; a closure sets only the status.

    If ``described`` is false, XML parsing is skipped, and description and tax status are null.
    """
    patches = project(
        actions.filter(IS_ACCOUNT_ACTION),
        "action_no",
        account_id="ca_id",
        customer_id="c_id",
        effective_date=date_of("action_ts"),
        status="CASE action_type WHEN 'UPDACCT' THEN NULL WHEN 'CLOSEACCT' THEN 'INACTIVE' ELSE 'ACTIVE' END",
        broker_id="if(action_type = 'CLOSEACCT', NULL, ca_b_id)",
        body="if(action_type = 'CLOSEACCT', NULL, body)",
    )
    if not described:
        return with_columns(
            patches.drop("body"), **dict.fromkeys(_XML_FIELDS, "CAST(NULL AS string)")
        )
    return with_action_fields(patches, _XML_FIELDS).drop("well_formed")


def build_versions_from_patches(patches: DataFrame, actions: DataFrame) -> DataFrame:
    """Build one version per patch, plus one for each account closed by a customer deactivation.

    The first patch determines the owner. A deactivation in ``actions`` cascades to all accounts that
    the customer had at that point, including closed ones.
    """
    owners = aggregate(
        patches,
        ["account_id"],
        customer_id="min_by(customer_id, action_no)",
        _opened="min(action_no)",
    )
    deactivations = project(
        actions.filter("action_type = 'INACT'"),
        "action_no",
        customer_id="c_id",
        effective_date=date_of("action_ts"),
        status="'INACTIVE'",
    )
    if is_small(patches) and is_small(actions):
        candidate_closures = repartition_for_compute(owners).join(
            deactivations, "customer_id"
        )
    else:
        candidate_closures = many_to_many_join(
            materialize_if_large(owners),
            deactivations,
            "customer_id",
            _ACCOUNTS_PER_PART,
        )
    closures = candidate_closures.filter("_opened < action_no").drop("_opened")
    history = build_history(
        union_all([patches, closures]),
        "account_id",
        ["action_no"],
        _first=running_min("struct(action_no, customer_id)"),
        **{name: forward_fill(name) for name in ("status", "broker_id", *_XML_FIELDS)},
    )
    return with_columns(
        history,
        customer_id="_first.customer_id",
        account_desc=empty_to_null("account_desc"),
        tax_status=to_number("tax_status", "int"),
    ).drop("_first")


def account_versions(actions: DataFrame, *, described: bool = True) -> DataFrame:
    """Build the version history of every account in the action log, without dimension lookups."""
    return build_versions_from_patches(
        extract_account_patches(actions, described=described), actions
    )


def build_accounts(
    versions: DataFrame, customers: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Build the account dimension by joining each account version to its broker and to one version of its owner."""
    history = with_surrogate_keys(versions, "sk_account_id", ["account_id", "version"])
    return join_brokers(_join_owner_at_version_end(history, customers), brokers)


def parse_account_updates(
    records: DataFrame, effective_date: datetime.date | None = None
) -> DataFrame:
    """Map change records to the columns of ``account_versions``. They are full rows and are not forward filled.

    They take effect on ``effective_date``, or on their own ``batch_date`` if it is omitted.
    """
    return project(
        records.filter("ca_id IS NOT NULL"),
        "batch_no",
        "seq_no",
        account_id="ca_id",
        customer_id="c_id",
        effective_date=f"DATE'{effective_date}'" if effective_date else "batch_date",
        status=activity_status("st_id"),
        broker_id="ca_b_id",
        account_desc=empty_to_null("ca_name"),
        tax_status="ca_tax_st",
    )


def join_current_owners(
    versions: DataFrame, customers: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Join an incremental batch's account versions to their broker and to the current version of their owner."""
    versions_with_owners = join_current_version(
        versions, customers, "customer_id", "sk_customer_id", customer_version="version"
    )
    return join_brokers(versions_with_owners, brokers)


def join_brokers(versions: DataFrame, brokers: DataFrame) -> DataFrame:
    """Add ``sk_broker_id``, and set ``broker_id`` to null where it has no match in ``brokers``."""
    joined = versions.join(
        project(brokers, "broker_id", "sk_broker_id", _listed="broker_id"),
        "broker_id",
        "left",
    )
    return with_columns(joined, broker_id="_listed").drop("_listed")


def _join_owner_at_version_end(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each account version to the owner's first version that ends on or after its own end date."""
    owners_by_end_date = aggregate(
        customers,
        ["customer_id", "end_date"],
        _owner="min(struct(effective_date, version, sk_customer_id))",
    )
    periods = project(
        owners_by_end_date,
        "customer_id",
        "_owner.sk_customer_id",
        customer_version="_owner.version",
        valid_from="lag(end_date) OVER (PARTITION BY customer_id ORDER BY end_date) + 1",
        valid_until=f"nullif(end_date, {OPEN_END_DATE}) + 1",
    )
    return period_join(
        versions,
        materialize_if_large(periods),
        "customer_id",
        "end_date",
        find_long_histories(customers),
    )
