"""Streaming ingestion of batch folders from a landing directory into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.relational import project
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.loading import load_batches
from tallyhouse.sources.extracts import BATCH_DATE_FILE, iter_complete_batches
from tallyhouse.sources.feeds import Dialect
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.deliveries import (
    create_file_stream_reader,
    build_checkpointed_writer,
)

log = logging.getLogger(__name__)


def build_landing_folder_writer(
    landing_path: str,
    warehouse: TableStore,
    options: LoadOptions = LoadOptions(),
    *,
    dialect: Dialect = Dialect(),
) -> DataStreamWriter:
    """Build a writer that loads each complete ``Batch<n>`` folder in ``landing_path`` once, in numeric order.

    Producers write the batch date file last, so the stream uses it as a completion marker. An
    out-of-order batch is deferred until its predecessors have arrived. The next batch number comes
    from the warehouse's own commits, so a replay after a crash is idempotent. Batches that are
    already available are loaded before the writer is returned.
    """
    spark = warehouse.spark

    def get_next_batch_no() -> int:
        return warehouse.snapshot().batch + 1

    def load_ready_batches() -> None:
        load_batches(
            warehouse,
            iter_complete_batches(spark, landing_path, get_next_batch_no(), dialect),
            options,
        )

    def process_markers(new_markers: DataFrame, batch_id: int) -> None:
        load_ready_batches()
        arrived_batches = project(
            new_markers,
            batch_no=r"try_cast(regexp_extract(path, r'/Batch(\d+)/[^/]*$', 1) AS int)",
        )
        for (pending_batch_no,) in (
            arrived_batches.filter(f"batch_no >= {get_next_batch_no()}")
            .distinct()
            .collect()
        ):
            log.warning(
                "Batch %d has arrived, but waits for batch %d.",
                pending_batch_no,
                get_next_batch_no(),
            )

    load_ready_batches()
    markers = project(
        create_file_stream_reader(spark).text(
            f"{landing_path}/Batch*/{BATCH_DATE_FILE}"
        ),
        path="_metadata.file_path",
    )
    return build_checkpointed_writer(markers, warehouse).foreachBatch(process_markers)
