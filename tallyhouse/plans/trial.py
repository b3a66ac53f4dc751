"""Load a subset of the warehouse from staged feeds into scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.historical import HistoricalLoad
from tallyhouse.plans.incremental import IncrementalLoad
from tallyhouse.plans.loading import load_batches
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.store import Snapshot, TableStore


def run_trial_load(
    spark: SparkSession,
    data_dir: str,
    *steps: str,
    all_batches: bool = False,
    options: LoadOptions = LoadOptions(),
) -> Snapshot:
    """Run the given load steps and their dependencies on the historical batch, or on all batches."""
    feeds = StagedFeeds(spark, data_dir)
    warehouse = TableStore(spark, create_scratch_folder(spark, "warehouse"))
    batches = feeds.batches() if all_batches else [feeds.batch(HISTORICAL_BATCH)]
    historical_load = partial(HistoricalLoad, only=steps)
    incremental_load = partial(IncrementalLoad, only=steps)
    load_batches(
        warehouse, batches, options, first=historical_load, later=incremental_load
    )
    return warehouse.snapshot()
