"""Entry points for loading batches into a warehouse.

Each batch becomes one version of the warehouse's ``TableStore``. Its tables and both markers are
published in one atomic commit, so a batch that fails before its end marker is not loaded and can
be retried, while resubmitting a completed batch is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import wait
from itertools import batched

from pyspark.sql import SparkSession

from tallyhouse.plans.batch_load import BatchLoad, LoadOptions
from tallyhouse.plans.historical import HistoricalLoad
from tallyhouse.plans.incremental import IncrementalLoad
from tallyhouse.session import (
    CODEGEN_SETTINGS,
    start_in_background,
    with_default_settings,
)
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.sources.feeds import HISTORICAL_BATCH, Batch, Dialect
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)

# Pending batches are pipelined, so a table does not wait for unrelated tables of the previous batch.
_MAX_CONCURRENT_BATCHES = 3


class MissingBatchError(LookupError):
    """Raised when a batch is submitted before its predecessor."""


def load_extracts(
    spark: SparkSession,
    extract_dir: str,
    warehouse_path: str,
    batch_no: int,
    options: LoadOptions = LoadOptions(),
    *,
    dialect: Dialect = Dialect(),
) -> bool:
    """Load one folder of extract files. Return ``False`` if the batch was already loaded."""
    batch = ExtractFolder(spark, extract_dir, batch_no, dialect)
    return bool(load_batches(TableStore(spark, warehouse_path), [batch], options))


def load_batches(
    warehouse: TableStore,
    batches: Iterable[Batch],
    options: LoadOptions = LoadOptions(),
    *,
    first: Callable[..., BatchLoad] = HistoricalLoad,
    later: Callable[..., BatchLoad] = IncrementalLoad,
) -> list[int]:
    """Load the batches that are not yet in the warehouse, in order, and return their numbers.

    ``first`` and ``later`` create the historical and incremental loads; pass subclasses to override or add steps.
    """
    snapshot = warehouse.snapshot()
    last_batch_no = snapshot.batch
    pending_batches = sorted(
        (batch for batch in batches if batch.number > last_batch_no),
        key=lambda batch: batch.number,
    )
    for expected_batch_no, batch in enumerate(pending_batches, start=last_batch_no + 1):
        if batch.number != expected_batch_no:
            raise MissingBatchError(
                f"Batch {batch.number} cannot be loaded before batch {expected_batch_no}."
            )
    write_batches(snapshot, pending_batches, options, first=first, later=later)
    return [batch.number for batch in pending_batches]


def write_batches(
    snapshot: Snapshot,
    batches: Sequence[Batch],
    options: LoadOptions = LoadOptions(),
    *,
    first: Callable[..., BatchLoad] = HistoricalLoad,
    later: Callable[..., BatchLoad] = IncrementalLoad,
    version: int | None = None,
) -> Snapshot:
    """Apply the batches on top of ``snapshot`` and return the resulting snapshot.

    Each batch is committed as its own version. If ``version`` is given, they are only staged as part of that version.
    """
    for concurrent_batches in batched(batches, _MAX_CONCURRENT_BATCHES):
        loads = []
        for batch in concurrent_batches:
            snapshot = snapshot.next_draft(version)
            load_factory = first if batch.number == HISTORICAL_BATCH else later
            loads.append(
                load_factory(batch, snapshot, options, loads[-1] if loads else None)
            )
        snapshot = _write_and_finish(loads, Draft.stage if version else Draft.commit)
    return snapshot


def _write_and_finish(
    loads: list[BatchLoad], finalize: Callable[[Draft], Snapshot]
) -> Snapshot:
    """Run all loads concurrently and finalize them in order, stopping at the first failure."""
    with scratch_scope(), with_default_settings(loads[0].spark, CODEGEN_SETTINGS):
        futures = [start_in_background(load.spark, load.write_all) for load in loads]
        try:
            for load, future in zip(loads, futures):
                future.result()
                snapshot = finalize(load.draft)
                log.info(
                    "Batch %d is written to version %d of %s.",
                    snapshot.batch,
                    snapshot.version,
                    snapshot.store.root,
                )
                if load.options.on_loaded:
                    load.options.on_loaded(snapshot)
            return snapshot
        finally:
            wait(futures)
            for load in loads:
                load.batch.release()
