"""Scorecards: logistic regressions that are stored as plain weights and applied in SQL."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.scaling import fit_feature_scales, load_json, save_json
from tallyhouse.operators.relational import with_columns, project

# Hash buckets per categorical column, which bounds the model size regardless of cardinality.
_NUM_HASH_BUCKETS = 1 << 20
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class Scorecard:
    """A linear model of the label's log-odds: an intercept, plus weights per SQL expression and per hashed category."""

    intercept: float
    weights: dict[str, float]
    code_weights: dict[str, dict[str, float]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_features: Mapping[str, str],
        categorical_columns: Sequence[str],
    ) -> Scorecard:
        """Fit a model of the boolean ``label`` column on named numeric expressions and categorical columns.

        Every observed category gets a weight, however rare. Null and unseen categories have weight 0.
        Categories are hashed into about a million buckets per column, and those that collide share a weight.
        """
        bucket_aggs = (
            f"sort_array(collect_set({_hash_bucket_expr(column)}))"
            for column in categorical_columns
        )
        row_count, positive_count, *buckets = df.selectExpr(
            "count(*)", "count_if(label)", *bucket_aggs
        ).first()
        if positive_count in (0, row_count):
            return cls(
                math.log((positive_count + 1) / (row_count - positive_count + 1)),
                {},
                {},
            )
        buckets = {
            column: observed
            for column, observed in zip(categorical_columns, buckets)
            if observed
        }
        terms = [
            scale.standardized
            for scale in fit_feature_scales(df, numeric_features).values()
        ]
        lr_model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(
            _build_feature_vectors(df, terms, buckets)
        )
        weights = (
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in lr_model.coefficients.toArray()
        )
        term_weights, *bucket_weights = (
            dict(zip(names, islice(weights, len(names))))
            for names in (terms, *buckets.values())
        )
        return cls(
            round(lr_model.intercept, _WEIGHT_DECIMALS),
            term_weights,
            dict(zip(buckets, bucket_weights)),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorecard:
        return cls(**load_json(spark, f"{model_dir}/scorecard.json"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_json(spark, f"{model_dir}/scorecard.json", asdict(self))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the label is true. It is never null."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {term}" for term, weight in self.weights.items()),
        ]
        df = with_columns(df, score=" + ".join(terms))
        for column, weights in self.code_weights.items():
            df = with_columns(
                _look_up(df, column, weights), score="score + coalesce(_found, 0)"
            ).drop("_found")
        return with_columns(df, score="1 / (1 + exp(-score))")


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve of ``score`` against ``label``, or None unless both classes are present."""
    if not project(scored, mixed="min(label) < max(label)").first().mixed:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(project(scored, "score", label="CAST(label AS double)"))


def _hash_bucket_expr(column: str) -> str:
    return (
        f"nvl2({column}, string(pmod(xxhash64({column}), {_NUM_HASH_BUCKETS})), NULL)"
    )


def _look_up(
    df: DataFrame, column: str, values_by_bucket: Mapping[str, float]
) -> DataFrame:
    """Add ``_found``, the value mapped to the column's hash bucket. At most ``_NUM_HASH_BUCKETS`` rows are broadcast."""
    entries = F.explode(
        F.from_json(F.lit(json.dumps(values_by_bucket)), "map<string, double>")
    ).alias("_slot", "_found")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(entries)
    return df.join(
        lookup_df.hint("broadcast"),
        F.expr(f"{_hash_bucket_expr(column)} = _slot"),
        "left",
    ).drop("_slot")


def _build_feature_vectors(
    df: DataFrame, terms: Sequence[str], buckets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Assemble sparse ``features``: the numeric terms, followed by each categorical column's one-hot encoded bucket."""
    term_columns = {f"_term_{index}": term for index, term in enumerate(terms)}
    df = with_columns(df, label="double(label)", **term_columns)
    for column, column_buckets in buckets.items():
        indexed = _look_up(
            df, column, {bucket: index for index, bucket in enumerate(column_buckets)}
        )
        # OneHotEncoder drops the last category, so map nulls to that index.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(column_buckets) + 1}}
        indexed = with_columns(
            indexed, _found=f"coalesce(_found, {len(column_buckets)})"
        ).withMetadata("_found", metadata)
        encoder = OneHotEncoder(inputCol="_found", outputCol=f"_encoded_{column}").fit(
            indexed
        )
        df = encoder.transform(indexed).drop("_found")
    feature_columns = [*term_columns, *(f"_encoded_{column}" for column in buckets)]
    return (
        VectorAssembler(inputCols=feature_columns, outputCol="features")
        .transform(df)
        .select("label", "features")
    )
