"""Numeric feature standardisation, and JSON persistence for model parameters and metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import project
from tallyhouse.storage.files import Location

log = logging.getLogger(__name__)


class FeatureScale(NamedTuple):
    """A feature's SQL expression, with the mean and standard deviation of its non-null values."""

    expression: str
    mean: float
    deviation: float

    @property
    def standardized(self) -> str:
        """SQL for the feature scaled to zero mean and unit variance. Nulls and constant features map to 0."""
        return f"coalesce(try_divide({self.expression} - {self.mean!r}D, {self.deviation!r}D), 0D)"


def steady(value: float | None) -> float:
    """Round a fitted value to 10 significant digits, since further digits vary with task completion order."""
    return float(f"{value or 0.0:.10g}")


def fit_feature_scales(
    df: DataFrame, features: Mapping[str, str]
) -> dict[str, FeatureScale]:
    """Compute the mean and standard deviation of each named SQL expression in a single pass."""
    moments = project(
        df,
        **{
            name: f"array(avg({sql}), stddev_pop({sql}))"
            for name, sql in features.items()
        },
    ).first()
    return {
        name: FeatureScale(sql, *map(steady, moments[name]))
        for name, sql in features.items()
    }


def save_json(spark: SparkSession, path: str, content: Any) -> None:
    Location(spark, path).create_text(json.dumps(content, indent=1))


def load_json(spark: SparkSession, path: str) -> Any:
    return json.loads(Location(spark, path).read_text())


def report(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and save them to ``report.json`` in its folder."""
    log.info("Model in %s: %s", folder, metrics)
    save_json(spark, f"{folder}/report.json", metrics)
