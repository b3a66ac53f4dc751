"""Assign rows to shards using a deterministic, reproducible shuffle, implemented entirely in Spark SQL.

Rows are numbered, and a Feistel network permutes the row numbers (Bellare, Ristenpart, Rogaway and
Stegers, 2009). The network's domain is slightly larger than the row count, so out-of-range values are
permuted again until they are in range (cycle walking; Black and Rogaway, 2002). Positions are then
assigned to shards round-robin. The permutation is invertible and is never materialized as a lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import checkpoint, checkpoint_and_count
from tallyhouse.llm.spans import let
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.storage.scratch import ROW_POSITION_HASH

_FEISTEL_ROUNDS = 8
_ADDED_COLUMNS = ("row_number", "shard", "slot")


class FeistelPermutation(NamedTuple):
    """A seeded permutation of ``range(size)``, expressed as SQL.

    The network's domain is a grid of about ``sqrt(size)`` by ``sqrt(size)`` values. Fewer than one side's
    worth are out of range, which bounds both the longest cycle walk and the number of rows that need one.
    """

    size: int
    seed: int = 0

    def position(self, row_number: str) -> str:
        """Return a SQL expression for the shuffled position of ``row_number``."""
        width, height = self._sides()
        round_expr = f"{width}L * (_v % {height}) + pmod(_v DIV {height} + {self._mask(f'_v % {height}')}, {width})"
        return self._walk(row_number, f"sequence(1, {_FEISTEL_ROUNDS})", round_expr)

    def number(self, position: str) -> str:
        """Return a SQL expression for the inverse: the row number at position ``slot * shards + shard``."""
        width, height = self._sides()
        round_expr = f"{height}L * pmod(_v - {self._mask(f'_v DIV {width}')}, {width}) + _v DIV {width}"
        return self._walk(position, f"sequence({_FEISTEL_ROUNDS}, 1)", round_expr)

    def _sides(self) -> tuple[int, int]:
        width = math.isqrt(max(self.size - 1, 0)) + 1
        return width, max(-(-self.size // width), 1)

    def _mask(self, half: str) -> str:
        return f"pmod(xxhash64({self.seed}L, _round, {half}), {self._sides()[0]})"

    def _walk(self, start: str, rounds: str, round_expr: str) -> str:
        def apply_rounds(value: str) -> str:
            return f"aggregate({rounds}, bigint({value}), (_v, _round) -> {round_expr})"

        num_out_of_range = math.prod(self._sides()) - self.size
        walk_step = f"(_at, _turn) -> if(_at < {self.size}, _at, {apply_rounds('_at')})"
        walk_expr = f"if(_first < {self.size}, _first, aggregate(sequence(0, {num_out_of_range}), _first, {walk_step}))"
        return let(walk_expr, _first=apply_rounds(start))


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a zero-based ``row_number``, sorted by ``order``, and its ``shard`` and ``slot`` from ``FeistelPermutation``.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The same rows
    and seed give the same result regardless of partitioning or storage layout. Use a new seed per epoch.

    Every row gets its own slot, including duplicates and rows with nulls or arbitrarily long texts.
    Nulls sort first, and ties in ``order`` are broken by a hash of all columns. Existing columns with
    the same names as the added ones are overwritten. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = project(df, key=f"struct({', '.join(order)})", original="struct(*)")
    keyed_df, row_count = checkpoint_and_count(keyed_df)
    permuted_df = with_columns(
        _with_global_row_number(keyed_df),
        position=FeistelPermutation(row_count, seed).position("row_number"),
    )
    passthrough_cols = [
        f"original.`{column.replace('`', '``')}`"
        for column in df.columns
        if column.lower() not in _ADDED_COLUMNS
    ]
    return project(
        permuted_df,
        *passthrough_cols,
        "row_number",
        shard=f"int(position % {shards})",
        slot=f"position DIV {shards}",
    )


def write_shards(df: DataFrame, path: str, shards: int, **options) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path`` as Parquet, partitioned by ``shard``.

    Several tasks may write to one shard. Reading its files in filename order yields rows in slot order.
    """
    sharded_df = assign_shards(df, shards, **options).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_global_row_number(keyed_df: DataFrame) -> DataFrame:
    """Number rows globally by sorting range partitions and offsetting their ids by the preceding row count.

    Duplicate rows are interchangeable. Their position in the checkpoint acts as a salt, so a large group
    of duplicates can span several partitions instead of causing skew.
    """
    sort_cols = ["key", "content", "copy"]
    salted_df = project(
        keyed_df, "*", content="xxhash64(to_json(original))", copy=ROW_POSITION_HASH
    )
    sorted_df = salted_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df = checkpoint(
        project(
            sorted_df,
            "original",
            part="spark_partition_id()",
            id="monotonically_increasing_id()",
        )
    )
    partition_stats_df = aggregate(
        sorted_df, ["part"], size="count(*)", last_id="max(id)"
    )
    # There is only one offset per sort partition, so the global window and the broadcast stay small.
    offsets_df = project(
        partition_stats_df, "part", shift="sum(size) OVER (ORDER BY part) - 1 - last_id"
    )
    return project(
        sorted_df.join(offsets_df.hint("broadcast"), "part"),
        "original",
        row_number="id + shift",
    )
