"""Erasing the personal data of customers for good, while every key and fact stays joinable.

The warehouse keeps a list of what was erased, so that no later load or reload brings it back. A customer
stands on it by id. A person's name and address, and their id on the marketing list, stand there only as
SHA-256 digests. Each ``subject`` is erased from what was delivered ``through_batch``.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import match_key
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.batch_load import MESSAGE_LOG, QUARANTINE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.rejects import with_person_identifiers
from tallyhouse.storage.scratch import materialize, materialize_and_count
from tallyhouse.storage.store import Draft, Snapshot, TableStore

PERSONAL_COLUMNS = """tax_id last_name first_name middle_initial gender dob
    address_line1 address_line2 postal_code city state_prov country phone1 phone2 phone3 email1 email2
    agency_id credit_rating net_worth marketing_nameplate""".split()
ERASURES = "erasures"

# Tables that contain PII, and the columns to set to null in each. Prospect rows are deleted instead.
_COLUMNS_TO_CLEAR = {
    "dim_customer": PERSONAL_COLUMNS,
    MESSAGE_LOG: ["message_data"],
    QUARANTINE: ["record"],
    "prospect": [],
}
_MAX_BATCH_NO = 2**31 - 1

_CUSTOMER_SUBJECT = "'customer ' || customer_id"
_ALERT_SUBJECT = r"if(message_source = 'DimCustomer', 'customer ' || regexp_extract(message_data, r'^C_ID = (-?\d+)'), NULL)"
_PERSON_SUBJECT = f"sha2('person ' || nullif({match_key()}, ''), 256)"
_LISTING_SUBJECT = "sha2('listing ' || agency_id, 256)"
_SUBJECTS_BY_TABLE = {
    "dim_customer": [_CUSTOMER_SUBJECT],
    MESSAGE_LOG: [_ALERT_SUBJECT],
    QUARANTINE: [_CUSTOMER_SUBJECT, _PERSON_SUBJECT, _LISTING_SUBJECT],
    "prospect": [_PERSON_SUBJECT, _LISTING_SUBJECT],
}


class ErasureResult(NamedTuple):
    receipts: DataFrame  # ``cleared_alerts`` and ``deleted_prospects`` counts per erased ``customer_id``
    superseded: list[
        str
    ]  # Folders that still contain old copies of the data and are no longer referenced


def erase_customers(warehouse: TableStore, customers_df: DataFrame) -> ErasureResult:
    """Erase each ``customer_id`` from its dimension versions, its alerts and the marketing list in one commit.

    PII columns and alert data are set to null. Prospects that match the name and address of any of those
    versions are deleted, and later marketing lists do not restore them. If a later batch sends the
    customer again, the new data is stored. The operation is idempotent.

    A quarantined record has its text cleared if its subject can still be identified; see ``sources.rejects``.
    The row itself is kept so that the delivery can still be reconciled.

    The snapshots of earlier batches are erased too, so they remain available for reads and reloads.
    Only folders that contain an erased value are rewritten. The erasure is complete once the warehouse owner
    has deleted the ``superseded`` folders; this library never deletes them.
    """
    snapshot = warehouse.snapshot()
    customer_ids_df = materialize(
        customers_df.select("customer_id").dropna().distinct()
    )
    versions_df = snapshot.read("dim_customer").join(
        broadcast_if_small(customer_ids_df), "customer_id"
    )
    identities_df = materialize(
        project(versions_df, "customer_id", subject=_PERSON_SUBJECT).dropna().distinct()
    )

    draft = snapshot.revision()

    def record_and_apply_erasures() -> None:
        id_entries_df = project(
            customer_ids_df,
            subject=_CUSTOMER_SUBJECT,
            through_batch=str(snapshot.batch),
        )
        _upsert_erasure_entries(
            draft,
            union_all(
                [
                    id_entries_df,
                    project(identities_df, "subject", through_batch=str(_MAX_BATCH_NO)),
                ]
            ),
        )
        if ERASURES in draft:
            _apply_erasures(draft)

    _, receipts_df = run_concurrently(
        warehouse.spark,
        [
            record_and_apply_erasures,
            lambda: materialize(
                _build_receipts(snapshot, customer_ids_df, identities_df)
            ),
        ],
    )
    if draft.has_changes():
        draft.commit()
    table_prefixes = tuple(f"{warehouse.root}/{name}/" for name in _COLUMNS_TO_CLEAR)
    return ErasureResult(
        receipts_df,
        [
            folder
            for folder in warehouse.unused_folders()
            if folder.startswith(table_prefixes)
        ],
    )


def without_erased(state: Snapshot, name: str, rows: DataFrame) -> DataFrame:
    """Redact or drop a table's rows according to the erasure list in ``state``. The rows must have ``batch_no``."""
    if ERASURES not in state or name not in _COLUMNS_TO_CLEAR:
        return rows
    flagged_df = _with_erased_flag_for_table(state, name, rows)
    redacted_df = with_columns(
        flagged_df,
        **{
            column: f"if(_erased, NULL, {column})" for column in _COLUMNS_TO_CLEAR[name]
        },
    )
    return (
        redacted_df if _COLUMNS_TO_CLEAR[name] else flagged_df.filter("NOT _erased")
    ).select(rows.columns)


def exclude_erased_versions(state: Snapshot, versions_df: DataFrame) -> DataFrame:
    """Filter out erased customer versions, so that their blank names cannot produce false matches."""
    return (
        _with_erased_flag(state, versions_df, _CUSTOMER_SUBJECT).filter("NOT _erased")
        if ERASURES in state
        else versions_df
    )


def propagate_erasures(
    latest_snapshot: Snapshot, draft: Draft, versions_df: DataFrame
) -> None:
    """Copy the latest erasure list into a draft of an earlier snapshot, before later batches are reloaded onto it.

    The corrected customer versions in ``versions_df`` may contain a previously unknown name or address
    for an erased customer. That identity is then erased too.
    """
    if ERASURES in latest_snapshot:
        draft.adopt(ERASURES, latest_snapshot.tables()[ERASURES])
        erased_versions_df = _with_erased_flag(
            draft, versions_df, _CUSTOMER_SUBJECT
        ).filter("_erased")
        if _upsert_erasure_entries(
            draft,
            project(
                erased_versions_df,
                subject=_PERSON_SUBJECT,
                through_batch=str(_MAX_BATCH_NO),
            ),
        ):
            _apply_erasures(draft)


def get_inactive_customers(snapshot: Snapshot) -> DataFrame:
    """Return the ``customer_id`` of every customer whose current version is inactive."""
    return (
        snapshot.read("dim_customer")
        .filter("is_current AND status = 'INACTIVE'")
        .select("customer_id")
    )


def build_erasure_report(snapshot: Snapshot, receipts_df: DataFrame) -> DataFrame:
    """Report whether each customer was erased and how many non-null PII values remain in their stored versions."""
    pii_count_expr = " + ".join(f"count({column})" for column in PERSONAL_COLUMNS)
    counts_df = aggregate(
        snapshot.read("dim_customer"),
        ["customer_id"],
        versions="count(*)",
        personal_values=pii_count_expr,
    )
    return counts_df.join(receipts_df, "customer_id", "left").selectExpr(
        "customer_id",
        "cleared_alerts IS NOT NULL AS erased",
        "versions",
        "personal_values",
        "coalesce(cleared_alerts, 0) AS cleared_alerts",
        "coalesce(deleted_prospects, 0) AS deleted_prospects",
    )


def _with_erased_flag(
    state: Snapshot, rows: DataFrame, *subject_exprs: str
) -> DataFrame:
    """Add an ``_erased`` flag, true if any of the row's subjects has an erasure entry covering its batch."""
    erasures_df = broadcast_if_small(
        project(state.read(ERASURES), _subject="subject", _through="through_batch")
    )
    flagged_df = with_columns(rows, _erased="false")
    for subject_expr in subject_exprs:
        joined_df = flagged_df.join(
            erasures_df,
            F.expr(f"{subject_expr} = _subject AND batch_no <= _through"),
            "left",
        )
        flagged_df = with_columns(
            joined_df, _erased="_erased OR _subject IS NOT NULL"
        ).drop(*erasures_df.columns)
    return flagged_df


def _with_erased_flag_for_table(
    state: Snapshot, name: str, rows: DataFrame
) -> DataFrame:
    """Apply ``_with_erased_flag`` using all subject expressions defined for the table."""
    return _with_erased_flag(
        state,
        with_person_identifiers(rows) if name == QUARANTINE else rows,
        *_SUBJECTS_BY_TABLE[name],
    )


def _upsert_erasure_entries(draft: Draft, entries_df: DataFrame) -> bool:
    """Upsert entries that are new or have a higher ``through_batch``, and return whether there were any."""
    entries_df = aggregate(
        entries_df.dropna(), ["subject"], through_batch="max(through_batch)"
    )
    if ERASURES in draft:
        entries_df = _with_erased_flag(
            draft, with_columns(entries_df, batch_no="through_batch"), "subject"
        ).filter("NOT _erased")
    new_entries_df, count = materialize_and_count(
        entries_df.select("subject", "through_batch")
    )
    if count:
        draft.upsert(ERASURES, new_entries_df, ["subject"])
    return bool(count)


def _apply_erasures(draft: Draft) -> None:
    """Purge erased data from all tables that contain PII.

    A prospect's rows are deleted up to and including the last one with an erased name and address.
    Later rows with a different name or address are kept.
    """
    prospect_history_df = draft.read_ever_stored("prospect")
    last_match_df = aggregate(
        _with_erased_flag(draft, prospect_history_df, _PERSON_SUBJECT).filter(
            "_erased"
        ),
        ["agency_id"],
        matched_in="max(batch_no)",
    )
    through_batch_expr = f"coalesce(min(batch_no) FILTER (WHERE batch_no > matched_in) - 1, {_MAX_BATCH_NO})"
    cutoffs_df = aggregate(
        prospect_history_df.join(materialize(last_match_df), "agency_id"),
        ["agency_id"],
        through_batch=through_batch_expr,
    )
    _upsert_erasure_entries(
        draft, project(cutoffs_df, "through_batch", subject=_LISTING_SUBJECT)
    )

    def purge_table(name: str) -> None:
        has_pii_expr = (
            " OR ".join(f"{column} IS NOT NULL" for column in _COLUMNS_TO_CLEAR[name])
            or "true"
        )
        draft.purge(
            name,
            affected=lambda rows: _with_erased_flag_for_table(draft, name, rows).filter(
                f"_erased AND ({has_pii_expr})"
            ),
            clean=partial(without_erased, draft, name),
        )

    run_concurrently(
        draft.store.spark,
        [partial(purge_table, name) for name in _COLUMNS_TO_CLEAR if name in draft],
    )


def _build_receipts(
    snapshot: Snapshot, customer_ids_df: DataFrame, identities_df: DataFrame
) -> DataFrame:
    alerts_df = project(
        snapshot.read(MESSAGE_LOG), subject=_ALERT_SUBJECT, alert="true"
    )
    prospects_df = project(
        snapshot.read("prospect"), subject=_PERSON_SUBJECT, prospect="true"
    )
    subjects_df = broadcast_if_small(
        union_all(
            [
                project(customer_ids_df, "customer_id", subject=_CUSTOMER_SUBJECT),
                identities_df,
            ]
        )
    )
    affected_df = union_all(
        [
            customer_ids_df,
            union_all([alerts_df, prospects_df]).join(subjects_df, "subject"),
        ]
    )
    return aggregate(
        affected_df,
        ["customer_id"],
        cleared_alerts="count(alert)",
        deleted_prospects="count(prospect)",
    )
