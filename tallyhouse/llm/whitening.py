"""Embedding whitening: a linear transform that makes the covariance the identity matrix (Su et al., 2021).

Values are quantized to integers so that the scatter matrix can be accumulated without rounding error. Each
task splits every dimension into bit planes and packs each plane across rows into 64-bit words. The dot
product of two dimensions is then a weighted popcount of the bitwise AND of their planes (O'Neil and
Quass, 1997). Spark merges the partial sums, which are centred in integer arithmetic. The model is therefore
independent of partitioning, and a mean far from zero causes no loss of precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import temp_column_name
from tallyhouse.operators.relational import aggregate, with_columns, project

# Within this limit, the difference between any two quantized values fits in 64 bits.
_QUANTIZATION_LIMIT = 2**62
_BLOCK_ENTRIES = 1 << 20

# Each sum is passed to Spark as two decimals, its quotient and remainder by this base, to avoid overflow.
_SPLIT_BASE = 10**19
_EXACT_INTEGER_TYPE = pa.decimal128(38, 0)


class WhiteningModel(NamedTuple):
    """Parameters fitted by ``fit_whitening`` on ``n`` vectors. Sums and variances are in quantized units."""

    scale: int
    n: int
    sums: tuple[int, ...]  # per dimension
    axes: np.ndarray  # dimensions x components: unit eigenvectors of the covariance
    variances: np.ndarray  # per axis, in descending order
    explained: (
        np.ndarray
    )  # explained variance ratio per axis, relative to all dimensions


def fit_whitening(
    vectors: DataFrame, components: int = 32, scale: int = 64
) -> WhiteningModel:
    """Fit the principal axes of the ``embedding`` column, quantizing each value ``c`` to ``floor(scale * c)``.

    Duplicate rows are included. A vector is skipped if it is null, empty, not of the most common length
    (ties go to the greater length), or contains a value that is null, non-finite or beyond 2 ** 62 once
    quantized. Zero-variance axes cannot be whitened and are dropped, so fewer than two distinct vectors
    yield no axes. Each axis is oriented so that its largest-magnitude entry is positive.
    """
    length_counts = aggregate(
        project(vectors.filter(_is_quantizable(scale)), length="size(embedding)"),
        ["length"],
        n="count(*)",
    )
    dimensions, n = length_counts.orderBy(F.desc("n"), F.desc("length")).first() or (
        0,
        0,
    )
    if not n:
        return WhiteningModel(scale, 0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    gram = _compute_gram_matrix(
        project(vectors, embedding=_usable(dimensions, scale)), dimensions, scale
    )
    sums = gram[0, 1:]
    covariance = ((n * gram[1:, 1:] - np.outer(sums, sums)) / n**2).astype(float)

    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * dimensions * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return WhiteningModel(
        scale, n, tuple(sums), axes * signs, variances, variances / covariance.trace()
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, the projection onto the model's axes in standard deviations, and ``deviation``.

    ``deviation`` is the squared distance from the mean in quantized units, multiplied by ``n ** 2`` to make it
    an exact integer; it is null if it exceeds 38 digits. Both columns are null for vectors the fit would skip.
    All rows and other columns are preserved; existing columns with these two names are overwritten.
    """

    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def transform(embeddings: pa.Array) -> pa.Array:
        quantized = _quantize(embeddings.drop_null(), len(model.sums), model.scale)
        is_null = embeddings.is_null().to_numpy(zero_copy_only=False)
        return _apply_whitening(quantized, model).take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        )

    result_col = temp_column_name()
    transformed = vectors.withColumn(
        result_col, transform(F.expr(_usable(len(model.sums), model.scale)))
    )
    return with_columns(
        transformed,
        whitened=f"{result_col}.whitened",
        deviation=f"{result_col}.deviation",
    ).drop(result_col)


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix.

    Null vectors are ignored. Returns 0 if there are no vectors or no components.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
            if len(batch)
        )
        total = sum(block.T @ block for block in map(_prepend_ones_column, blocks))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

    partial_sums = (
        df.filter("size(whitened) > 0")
        .select("whitened")
        .mapInArrow(aggregate_partition, "cell long, total double")
    )
    totals = (
        aggregate(partial_sums, ["cell"], total="sum(total)")
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if not len(totals):
        return 0.0
    moments = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def bit_sliced_gram_matrix(block: np.ndarray) -> np.ndarray:
    """Compute ``block.T @ block`` in arbitrary-precision integers using popcounts over bit planes.

    Each column's minimum is subtracted first, so only the bits of its value range need planes.
    """
    col_mins = block.min(axis=0)
    shifted = np.zeros((block.shape[1], -(-len(block) // 64) * 64), np.int64)
    shifted[:, : len(block)] = (block - col_mins).T
    shifted = shifted.astype(np.min_scalar_type(shifted.max()))
    planes = [
        np.packbits(shifted >> bit & 1, axis=1).view(np.uint64)
        for bit in range(int(shifted.max()).bit_length())
    ]

    gram = np.zeros((len(col_mins), len(col_mins)), object)
    sums = np.zeros(len(col_mins), object)
    for (bit, plane), (other_bit, other_plane) in combinations_with_replacement(
        enumerate(planes), 2
    ):
        popcounts = np.array(
            [np.bitwise_count(words & other_plane).sum(axis=1) for words in plane]
        )
        gram += (popcounts if bit == other_bit else popcounts + popcounts.T).astype(
            object
        ) << bit + other_bit
        if bit == other_bit:
            sums += popcounts.diagonal().astype(object) << bit
    col_mins = col_mins.astype(object)
    return (
        gram
        + np.outer(col_mins, sums)
        + np.outer(sums + len(block) * col_mins, col_mins)
    )


def _is_quantizable(scale: int) -> str:
    """Build a SQL predicate for non-empty embeddings within the quantization limit.

    Spark orders NaN above all numbers, so the same comparison also rejects NaN and infinities.
    """
    return f"size(embedding) > 0 AND forall(embedding, _entry -> abs({scale} * double(_entry)) < {_QUANTIZATION_LIMIT}D)"


def _usable(dimensions: int, scale: int) -> str:
    return f"if(size(embedding) = {dimensions} AND {_is_quantizable(scale)}, embedding, NULL)"


def _quantize(embeddings: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (
        np.floor(scale * values).astype(np.int64).reshape(len(embeddings), dimensions)
    )


def _prepend_ones_column(block: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the Gram matrix also contains the row count and column sums."""
    return np.insert(block, 0, 1, axis=1)


def _compute_gram_matrix(vectors: DataFrame, dimensions: int, scale: int) -> np.ndarray:
    """Compute the exact Gram matrix of the quantized embeddings, with a column of ones prepended.

    Each task emits only the upper triangle, whose size depends solely on the number of dimensions.
    """
    matrix_size = dimensions + 1
    rows_per_block = max(_BLOCK_ENTRIES // dimensions, 4096)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((matrix_size, matrix_size), object)
        for batch in batches:
            embeddings = batch["embedding"].drop_null()
            for start in range(0, len(embeddings), rows_per_block):
                total += bit_sliced_gram_matrix(
                    _prepend_ones_column(
                        _quantize(
                            embeddings[start : start + rows_per_block],
                            dimensions,
                            scale,
                        )
                    )
                )
        cells = total[np.triu_indices(matrix_size)]
        split_columns = {
            "high": pa.array(cells // _SPLIT_BASE, _EXACT_INTEGER_TYPE),
            "low": pa.array(cells % _SPLIT_BASE, _EXACT_INTEGER_TYPE),
        }
        yield pa.record_batch({"cell": np.arange(len(cells)), **split_columns})

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "cell long, high decimal(38,0), low decimal(38,0)"
    )
    totals = (
        aggregate(partial_sums, ["cell"], high="sum(high)", low="sum(low)")
        .toArrow()
        .sort_by("cell")
    )
    gram = np.zeros((matrix_size, matrix_size), object)
    high_low_pairs = zip(
        totals["high"].to_pylist(), totals["low"].to_pylist(), strict=True
    )
    gram[np.triu_indices(matrix_size)] = [
        int(high) * _SPLIT_BASE + int(low) for high, low in high_low_pairs
    ]
    return gram + np.triu(gram, 1).T


def _apply_whitening(quantized: np.ndarray, model: WhiteningModel) -> pa.StructArray:
    """Compute ``whitened`` and ``deviation`` for quantized vectors.

    The integer and fractional parts of the mean are subtracted separately to preserve precision for large values.
    """
    n = max(model.n, 1)
    mean_floors, remainders = (
        np.array([divmod(total, n) for total in model.sums], np.int64).reshape(-1, 2).T
    )
    offsets = quantized - mean_floors
    coordinates = (offsets - remainders / n) @ (model.axes / np.sqrt(model.variances))

    max_offset = int(np.abs(offsets).max(initial=0))
    exact_offsets = (
        offsets
        if max_offset * max(max_offset, n) * len(mean_floors) < 2**63
        else offsets.astype(object)
    )
    squared_norms, cross_terms = (
        (exact_offsets * factor).sum(axis=1).astype(object)
        for factor in (exact_offsets, remainders)
    )
    deviations = (
        n * n * squared_norms
        - 2 * n * cross_terms
        + sum(remainder**2 for remainder in remainders.tolist())
    )
    columns = [
        pa.ListArray.from_arrays(
            np.arange(len(quantized) + 1) * coordinates.shape[1], coordinates.ravel()
        ),
        pa.array(
            [
                value if value < 10**_EXACT_INTEGER_TYPE.precision else None
                for value in deviations
            ],
            _EXACT_INTEGER_TYPE,
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])
