"""Physical table layout (partitioning and sort order) that enables data skipping for key lookups.

Only built-in Spark features are used. Partition pruning skips whole files, and sorting by the lookup
key lets Parquet min/max statistics skip most pages in the remaining files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.operators.relational import aggregate, with_columns, project

# Minimum number of consecutive IDs that an ID range partition spans.
IDS_PER_RANGE_SETTING = "spark.tallyhouse.idsPerRange"
_DEFAULT_IDS_PER_RANGE = 1 << 20

# A page is the smallest unit that Parquet can skip.
PAGE_ROWS = 2048
ISOLATION_FLAG_COLUMN = "is_apart"


@dataclass(frozen=True)
class StorageLayout:
    """The sort order and partitioning of a table's files.

    Files are sorted by ``order``, whose first column is the lookup key. The partition column ``partition``
    is computed by ``value``, an integer expression over the ``source`` column. Rows matching the ``apart``
    predicate are isolated in their own partition, which can be overwritten independently.
    """

    order: Sequence[str] = ()
    partition: str | None = None
    source: str | None = None
    value: str | None = None
    apart: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "order", tuple(self.order))

    def by_month(self, date_col: str) -> StorageLayout:
        """Return a copy of this layout partitioned by the calendar month of ``date_col``."""
        return replace(
            self,
            partition="month_no",
            source=date_col,
            value=f"year({date_col}) * 100 + month({date_col})",
        )

    def by_id_range(self, ids_df: DataFrame) -> StorageLayout:
        """Return a copy of this layout range-partitioned by the lookup key.

        Ranges are sized from the single-column ``ids_df``, which should be representative of the key values.
        Sparse IDs get wider ranges to avoid tiny partitions. Range numbers wrap at a modulus far above the
        current range count, which bounds the number of partitions regardless of future IDs.
        """
        min_width = int(
            ids_df.sparkSession.conf.get(
                IDS_PER_RANGE_SETTING, str(_DEFAULT_IDS_PER_RANGE)
            )
        )
        min_shift = (min_width - 1).bit_length()
        buckets_df = aggregate(
            project(ids_df.toDF("id"), cell=f"shiftright(bigint(id), {min_shift})"),
            ["cell"],
            n="count(*)",
        )
        shifts_df = project(
            buckets_df, "*", wider=f"explode(sequence(0, {63 - min_shift}))"
        )
        candidates = aggregate(
            shifts_df,
            ["wider"],
            ranges="count(DISTINCT shiftright(cell, wider))",
            n="sum(n)",
        ).collect()
        extra_shift, num_ranges, _ = min(
            (row for row in candidates if row.ranges <= 4 * row.n / min_width + 16),
            default=(0, 0, 0),
        )
        key = self.order[0]
        partition_expr = f"int(pmod(shiftright(bigint({key}), {min_shift + extra_shift}), {16 * num_ranges + 4093}))"
        return replace(self, partition=f"{key}_range", source=key, value=partition_expr)

    def partitions(self) -> dict[str, str]:
        """Map each partition column to its SQL expression, outermost first."""
        partition_exprs = (
            {ISOLATION_FLAG_COLUMN: f"({self.apart}) IS TRUE"} if self.apart else {}
        )
        return partition_exprs | (
            {self.partition: self.value} if self.partition else {}
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance by them if ``partition`` is set. Spark splits skewed partitions."""
        df = with_columns(df, **self.partitions())
        return df.hint("rebalance", *self.partitions()) if self.partition else df

    def writer(self, rebalanced_df: DataFrame) -> DataFrameWriter:
        if not (self.order or self.partitions()):
            return rebalanced_df.write
        writer = rebalanced_df.sortWithinPartitions(
            *self.partitions(), *self.order
        ).write.partitionBy(*self.partitions())
        return (
            writer.option("parquet.page.row.count.limit", PAGE_ROWS)
            if self.order
            else writer
        )
