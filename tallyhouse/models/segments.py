"""Segmentation by k-means clustering on standardised features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.scaling import (
    FeatureScale,
    fit_feature_scales,
    load_json,
    save_json,
    steady,
)
from tallyhouse.operators.relational import aggregate, with_columns, project

_POINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class Segmentation:
    """A k-means model that assigns each row to the segment of the nearest centroid in ``centres``.

    ``means`` holds the exact mean of each segment's rows, which differs from the centroid only
    if k-means stopped before fully converging.
    """

    scales: dict[str, FeatureScale]
    centres: list[list[float]]
    means: list[list[float]]

    @classmethod
    def learn(
        cls, df: DataFrame, features: Mapping[str, str], segments: int
    ) -> Segmentation:
        origin = [[0.0] * len(features)]
        model = cls(fit_feature_scales(df, features), origin, origin)
        if not (row_count := df.count()):
            return model
        # K-means initialisation depends on partitioning and row order, so make both deterministic first.
        points = project(
            df, raw=f"array({', '.join(features.values())})", point=model._point
        )
        points = points.repartition(
            row_count // _POINTS_PER_TASK + 1, "raw"
        ).sortWithinPartitions("raw")
        vectors = points.select(array_to_vector("point").alias("features"))
        kmeans_model = KMeans(
            k=segments, seed=0, maxIter=100, tol=1e-3, initSteps=3
        ).fit(vectors)
        centres = sorted(
            [steady(float(value)) for value in centre]
            for centre in kmeans_model.clusterCenters()
        )
        model = replace(model, centres=centres, means=centres)

        mean_expr = f"array({', '.join(f'avg({scale.standardized})' for scale in model.scales.values())})"
        means = dict(aggregate(model.assign(df), ["segment"], mean=mean_expr).collect())
        return replace(
            model,
            means=[
                list(map(steady, means.get(segment, centre)))
                for segment, centre in enumerate(centres)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Segmentation:
        saved = load_json(spark, f"{model_dir}/segments.json")
        return cls(
            {name: FeatureScale(*scale) for name, scale in saved["scales"].items()},
            saved["centres"],
            saved["means"],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_json(spark, f"{model_dir}/segments.json", asdict(self))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``segment`` and its Euclidean ``distance`` to that segment's mean."""
        with_distances = with_columns(
            with_columns(df, _point=self._point),
            _squares=_squared_distances_expr(self.centres),
        )
        assigned = with_columns(
            with_distances,
            segment="CAST(array_position(_squares, array_min(_squares)) - 1 AS int)",
        )
        return with_columns(
            assigned, distance=f"sqrt({_squared_distances_expr(self.means)}[segment])"
        ).drop("_point", "_squares")

    @property
    def _point(self) -> str:
        return (
            f"array({', '.join(scale.standardized for scale in self.scales.values())})"
        )


def _squared_distances_expr(centres: Sequence[Sequence[float]]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow(_point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"
