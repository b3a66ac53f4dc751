"""Helpers for reading a feed as a file stream and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhouse.layout import to_ddl
from tallyhouse.sources.staged import STAGED_TABLES
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.store import Draft, TableStore


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader with no file age limit. By default Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", f"{2**62}ms")


def read_feed_stream(spark: SparkSession, feed: str, landing_path: str) -> DataFrame:
    """Stream the Parquet files of a staged feed from ``landing_path`` and its subfolders."""
    return (
        create_file_stream_reader(spark)
        .schema(to_ddl(STAGED_TABLES[feed]))
        .parquet(landing_path, recursiveFileLookup=True)
    )


def build_micro_batch_writer(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Draft], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies ``process_batch`` to each micro-batch and commits it as one version of ``store``.

    Spark replays a micro-batch with the same ID if it stopped before checkpointing its progress.
    If that version was already committed, the replay only rebuilds Spark's state and writes nothing.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.commit_record(batch_id + 1).exists():
            batch_df.write.format("noop").mode("append").save()
            return
        draft = store.snapshot(batch_id).next_draft()
        with scratch_scope():
            process_batch(batch_df, draft)
        draft.commit()

    return (
        build_checkpointed_writer(stream, store)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
    )


def build_checkpointed_writer(stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a writer whose checkpoint location is under the store's root."""
    return stream.writeStream.option("checkpointLocation", f"{store.root}/_progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use ``writer.start()`` to run continuously instead."""
    writer.trigger(availableNow=True).start().awaitTermination()
