"""Streams that keep their state in stored tables, merging each micro-batch with the stored rows for its keys.

A running aggregate is not enough for these, since a later row can retract the effect of an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    get_latest_per_key,
    project,
)
from tallyhouse.operators.rolling import DAYS_PER_YEAR
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.sources.feeds import DELIVERY_ORDER
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Draft, TableStore
from tallyhouse.streaming.deliveries import build_micro_batch_writer
from tallyhouse.warehouse.accounts import (
    extract_account_patches,
    join_brokers,
    build_versions_from_patches,
)
from tallyhouse.warehouse.market import SYMBOL_DAY, rename_quote_columns
from tallyhouse.warehouse.watches import WATCH_KEY

ACCOUNT_VERSION_COLUMNS = (
    "account_id",
    "version",
    "customer_id",
    "broker_id",
    "status",
    "account_desc",
    "tax_status",
    "is_current",
    "effective_date",
    "end_date",
)
_MIN_SEQ_NO = -(2**63)


def keep_account_versions(
    actions: DataFrame, store: TableStore, brokers: DataFrame
) -> DataStreamWriter:
    """Maintain ``account_versions``, the SCD Type 2 account history. Micro-batches must arrive in action order.

    The current version of each affected account is prepended to its new actions as a patch that sets
    every field, so the batch logic for forward filling and customer deactivation applies unchanged.
    """

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = materialize(batch_df)
        patches = extract_account_patches(batch_df)
        if "account_versions" in draft:
            current_versions = materialize_if_large(
                _get_affected_accounts(
                    draft.read("account_versions"), patches, batch_df
                )
            )
            seed_patches = with_columns(
                current_versions,
                action_no=f"{_MIN_SEQ_NO}L",
                tax_status="CAST(tax_status AS string)",
            )
            history = build_versions_from_patches(
                patches.unionByName(project(seed_patches, *patches.columns)), batch_df
            )
            history_with_offsets = history.join(
                project(current_versions, "account_id", earlier="version - 1"),
                "account_id",
                "left",
            )
            versions = with_columns(
                history_with_offsets, version="version + coalesce(earlier, 0)"
            )
        else:
            versions = build_versions_from_patches(patches, batch_df)
        updates = project(join_brokers(versions, brokers), *ACCOUNT_VERSION_COLUMNS)
        draft.upsert("account_versions", updates, ["account_id", "version"])

    return build_micro_batch_writer(actions, store, merge_batch)


def keep_open_watches(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``open_watches``: the active watches per customer and symbol, by event time rather than arrival order.

    ``deciding_events`` retains only each pair's latest cancellation and the activations after it,
    which is all the state needed to handle late events.
    """

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        valid_events = batch_df.filter("w_action IN ('ACTV', 'CNCL')")
        new_events = project(
            valid_events,
            "w_action",
            "w_dts",
            "seq_no",
            customer_id="w_c_id",
            symbol="w_s_symb",
        )
        all_events = _union_with_stored_rows(
            new_events, draft, "deciding_events", WATCH_KEY
        ).distinct()
        last_cancels = aggregate(
            all_events.filter("w_action = 'CNCL'"),
            WATCH_KEY,
            last_cancel="max(struct(w_dts, seq_no))",
        )
        events_with_last_cancel = all_events.join(
            materialize_if_large(last_cancels), WATCH_KEY, "left"
        )
        retained_events = events_with_last_cancel.filter(
            "coalesce(struct(w_dts, seq_no) >= last_cancel, true)"
        ).drop("last_cancel")
        watch_counts = aggregate(
            draft.upsert("deciding_events", retained_events, WATCH_KEY),
            WATCH_KEY,
            open_watches="count_if(w_action = 'ACTV')",
            watching_since="min(w_dts) FILTER (WHERE w_action = 'ACTV')",
        )
        draft.upsert(
            "open_watches", watch_counts, WATCH_KEY, remove_where="open_watches = 0"
        )

    return build_micro_batch_writer(events, store, merge_batch)


def keep_yearly_ranges(quotes: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``yearly_ranges``: each symbol's latest close and its current 52-week high and low.

    A correction can retract a high or low, so ``recent_quotes`` retains the deduplicated quotes of each
    symbol's last 365 days. Older quotes can no longer affect the result and are evicted.
    """

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        all_quotes = _union_with_stored_rows(
            rename_quote_columns(batch_df).drop("volume"),
            draft,
            "recent_quotes",
            ["symbol"],
        )
        deduplicated_quotes = with_columns(
            get_latest_per_key(all_quotes, SYMBOL_DAY, DELIVERY_ORDER),
            age="datediff(max(quote_date) OVER (PARTITION BY symbol), quote_date)",
        )
        ranges = aggregate(
            draft.upsert(
                "recent_quotes",
                deduplicated_quotes.filter(f"age < {DAYS_PER_YEAR}").drop("age"),
                ["symbol"],
            ),
            ["symbol"],
            quote_date="max(quote_date)",
            close_price="max_by(close_price, quote_date)",
            high_52w="max(day_high)",
            high_date="min_by(quote_date, struct(-day_high, quote_date)) FILTER (WHERE day_high IS NOT NULL)",
            low_52w="min(day_low)",
            low_date="min_by(quote_date, struct(day_low, quote_date)) FILTER (WHERE day_low IS NOT NULL)",
        )
        draft.upsert("yearly_ranges", ranges, ["symbol"])

    return build_micro_batch_writer(quotes, store, merge_batch)


def _union_with_stored_rows(
    new_rows: DataFrame, draft: Draft, table: str, key: Sequence[str]
) -> DataFrame:
    if table not in draft:
        return new_rows
    new_rows = materialize(new_rows)
    affected_keys = materialize_if_large(project(new_rows, *key).distinct())
    return (
        draft.read(table)
        .join(affected_keys, list(key), "left_semi")
        .unionByName(new_rows)
    )


def _get_affected_accounts(
    stored_versions: DataFrame, patches: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return the current version of each account that has a patch or whose owner is being deactivated."""
    patched_accounts = project(patches, "account_id", is_named="true").distinct()
    deactivated_customers = project(
        actions.filter("action_type = 'INACT'"), customer_id="c_id", is_departing="true"
    ).distinct()
    current_versions = (
        stored_versions.filter("is_current")
        .join(patched_accounts, "account_id", "left")
        .join(materialize_if_large(deactivated_customers), "customer_id", "left")
    )
    return current_versions.filter("is_named OR is_departing")
