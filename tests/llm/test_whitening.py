"""Tests for embedding whitening against exact arithmetic and a reference eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.queries import whitened_embeddings
from tallyhouse.llm.whitening import (
    bit_sliced_gram_matrix,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpora import collect_sorted, stored


def make_embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def center_and_scale_by_n(vectors):
    """Quantize the vectors and return ``n * x - sum(x)`` as arbitrary-precision integers."""
    quantized = np.array(
        [
            [math.floor(64 * entry) + 1_000_000 for entry in vector]
            for vector in vectors
        ],
        object,
    )
    return len(quantized) * quantized - quantized.sum(axis=0)


@pytest.mark.parametrize(
    ("rows", "reach"), [(1, 5), (63, 1), (64, 300), (65, 2**20), (200, 2**62 - 1)]
)
def test_bit_sliced_gram_matrix_is_exact(rows, reach):
    block = np.random.default_rng(rows).integers(
        -reach, reach, (rows, 4), endpoint=True
    )
    block[:, 2] = -reach
    assert (
        bit_sliced_gram_matrix(block) == block.astype(object).T @ block.astype(object)
    ).all()


def test_report_matches_reference_eigendecomposition(spark, sample_dir):
    input_rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    scaled_deviations = center_and_scale_by_n(row["embedding"] for row in input_rows)
    n = len(input_rows)
    centered = (scaled_deviations / n).astype(float)
    variances, axes = np.linalg.eigh(centered.T @ centered / n)
    expected = (centered @ axes / np.sqrt(variances))[:, :-33:-1]

    report = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(n, 32) for name in report.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-9,
    )
    assert np.allclose(
        actual["explained"], variances[:-33:-1] / variances.sum(), rtol=1e-12
    )
    assert (actual["identity_error"] < 1e-12).all()


def test_results_are_identical_under_large_offset_and_repartitioning(spark):
    vectors = (
        np.random.default_rng(1).integers(-200, 200, (300, 5)) / 64 * [1, 2, 3, 4, 5]
    )
    dfs = [
        make_embeddings(spark, vectors.tolist()).coalesce(1),
        make_embeddings(spark, (vectors + 2.0**44).tolist()).repartition(7),
    ]
    base_model, shifted_model = (fit_whitening(df) for df in dfs)
    assert (base_model.axes == shifted_model.axes).all() and (
        base_model.variances == shifted_model.variances
    ).all()
    results = [
        collect_sorted(whiten(df, model).drop("embedding"), "vec_id")
        for df, model in zip(dfs, (base_model, shifted_model))
    ]
    assert results[0] == results[1]


def test_invalid_vectors_yield_nulls_and_are_excluded_from_fit(spark):
    valid = [[1.0, 0.0, 7.0], [0.0, 2.0, 7.0], [-1.0, -1.0, 7.0], [-1.0, -1.0, 7.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [math.nan] * 3,
        [0.0, -math.inf, 0.0],
        [1e300, 0.0, 0.0],
    ]
    df = make_embeddings(spark, valid + invalid).selectExpr(
        "*", "'mine' AS whitened", "'mine' AS length", "'mine' AS _entry"
    )
    model = fit_whitening(df)
    assert (model.n, model.axes.shape) == (
        4,
        (3, 2),
    ) and model.explained.sum() == pytest.approx(1)

    result = whiten(df, model)
    rows = collect_sorted(result, "vec_id")
    assert [row.deviation for row in rows] == [
        *(center_and_scale_by_n(valid) ** 2).sum(axis=1),
        *[None] * len(invalid),
    ]
    assert [row.whitened is None for row in rows] == [False] * 4 + [True] * len(invalid)
    assert rows[2].whitened == rows[3].whitened and {row.length for row in rows} == {
        "mine"
    }
    assert identity_error(result) < 1e-12


def test_deviations_stay_exact_beyond_64_bits(spark):
    vectors = [[1e12, 3.0], [-2e12, 1.0], [5.0, 4e11]]
    df = make_embeddings(spark, vectors)
    rows = collect_sorted(whiten(df, fit_whitening(df)), "vec_id")
    assert [int(row.deviation) for row in rows] == (
        center_and_scale_by_n(vectors) ** 2
    ).sum(axis=1).tolist()


def test_whitens_tied_variances_and_detects_mismatched_model(spark):
    unit_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    model = fit_whitening(make_embeddings(spark, unit_vectors))
    assert identity_error(whiten(make_embeddings(spark, unit_vectors), model)) < 1e-12
    scaled_df = make_embeddings(spark, [[3 * x + 5, 3 * y] for x, y in unit_vectors])
    assert identity_error(whiten(scaled_df, model)) == pytest.approx(8)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_report_is_empty_when_input_has_no_variance(spark, tmp_path, vectors):
    make_embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
