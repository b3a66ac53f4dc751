"""Helpers for applying Python functions to Spark partitions with bounded memory per task."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python workers at about ``max_bytes``, unless the session limit is already lower.

    The setting is not restored. Spark reads it at execution time, so a limit scoped to a ``with`` block
    would not apply to lazily evaluated results.
    """
    current = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(BATCH_BYTES_SETTING)
    )
    if max_bytes < current:
        spark.conf.set(BATCH_BYTES_SETTING, str(max_bytes))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as named tuples. Columns must not contain nulls or structs."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_cls = namedtuple("Row", column_names)
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        column_lists = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in chunk.columns]
            for chunk in chunks
        )
        for results in batched(
            func(chain.from_iterable(map(row_cls, *cols) for cols in column_lists)),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``key_cols`` and apply ``func`` to each group using ``map_rows``.

    Groups must be bounded in size. Overhead stays low even with millions of small groups.
    """

    def apply_per_group(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, attrgetter(*key_cols)):
            yield from func(list(group))

    return map_rows(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        apply_per_group,
        schema,
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.Table]:
    """Yield a table per group of consecutive rows with equal integer ``key_cols``. Groups must be bounded in size."""

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.stack([batch[column].to_numpy() for column in key_cols])
            boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for _, chunks in groupby(
        split_batches_by_key(), lambda chunk: [chunk[column][0] for column in key_cols]
    ):
        yield pa.Table.from_batches(list(chunks))


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield one or more consecutive slices of about ``target_bytes`` each. An oversized text is never split."""
    return slice_by_total_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def slice_by_total_size(sizes: Sequence[int], target_size: int) -> Iterator[slice]:
    """Yield one or more consecutive slices whose ``sizes`` sum to about ``target_size``, or more for oversized items.

    Unused Arrow memory is released between slices, since the pool would otherwise hold it for the worker's lifetime.
    """
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
