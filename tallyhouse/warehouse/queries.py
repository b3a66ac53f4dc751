"""Standalone queries that run individual table build steps on a directory of staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keys import with_sequential_keys
from tallyhouse.operators.relational import project
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.warehouse.customers import IS_CUSTOMER_ACTION
from tallyhouse.warehouse.prospects import classify_prospect_changes, tag_prospects


def prospect_nameplates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's marketing tags, normalized gender and customer match key."""
    tagged_prospects = tag_prospects(StagedFeeds(spark, data_dir)["prospects"])
    return project(
        tagged_prospects,
        "agency_id",
        "batch_no",
        "match_key",
        "gender",
        "marketing_nameplate",
    ).distinct()


def prospect_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the prospects in each incremental batch as new, changed or unchanged, and list the changed columns."""
    classified = classify_prospect_changes(
        StagedFeeds(spark, data_dir)["prospects"]
    ).filter(f"batch_no > {HISTORICAL_BATCH}")
    return project(
        classified, "batch_no", "agency_id", "change_class", "changed_columns"
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to all customer versions, continuing the sequence across batches."""
    feeds = StagedFeeds(spark, data_dir)
    actions = feeds["customer_actions"].filter(IS_CUSTOMER_ACTION)
    initial_versions = project(
        actions,
        batch_no=str(HISTORICAL_BATCH),
        source_no="action_no",
        customer_id="c_id",
    )
    incremental_versions = project(
        feeds["customer_changes"], "batch_no", source_no="seq_no", customer_id="c_id"
    )
    return with_sequential_keys(
        initial_versions.unionByName(incremental_versions),
        "surrogate_key",
        ["batch_no", "customer_id", "source_no"],
    )
