"""Jobs that train and apply the models on a directory of staged feeds.

Each job saves its artifacts, plus a ``report.json`` if the model can be evaluated, to ``model_dir``,
which must be a new directory. Scratch storage is used if it is omitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.watching import get_watched_pairs
from tallyhouse.functions.people import MATCH_COLUMNS, PROSPECT_NUMERIC_COLUMNS
from tallyhouse.models.activity import compute_daily_measures, detect_anomalous_days
from tallyhouse.models.recommendations import Recommender
from tallyhouse.models.scaling import report
from tallyhouse.models.scorecard import Scorecard, compute_roc_auc
from tallyhouse.models.segments import Segmentation
from tallyhouse.operators.relational import with_columns, get_latest_per_key, project
from tallyhouse.sources.feeds import HISTORICAL_BATCH
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.scratch import materialize, create_scratch_folder
from tallyhouse.warehouse.customers import build_customer_versions
from tallyhouse.warehouse.prospects import deduplicate_prospects, flag_customers
from tallyhouse.warehouse.trades import get_latest_records

# Prospect features. Agencies send 0 for an unknown age, rating or amount; amounts are log-transformed.
PROSPECT_NUMERIC_FEATURES = {
    **{
        name: f"if({name} > 0, double({name}), NULL)"
        for name in ("age", "credit_rating")
    },
    **{
        name: f"if({name} >= 0, double({name}), NULL)"
        for name in ("number_cars", "number_children", "number_credit_cards")
    },
    **{
        name: f"if({name} > 0, log1p({name}), NULL)" for name in ("income", "net_worth")
    },
}
_PROSPECT_CATEGORICAL_FEATURES = ("marital_status", "own_or_rent_flag")

# Features available at the time an order is placed.
_ORDER_NUMERIC_FEATURES = {
    name: f"log1p(abs(double({name})))" for name in ("t_qty", "t_bid_price")
}
_ORDER_CATEGORICAL_FEATURES = ("t_tt_id", "t_is_cash")


def prospect_conversion_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each prospect in the historical batch by its likelihood of being a customer.

    Agency ids ending in 0 or 5 are held out for evaluation.
    """
    historical_batch = StagedFeeds(spark, data_dir).batch(HISTORICAL_BATCH)
    customers = build_customer_versions(
        historical_batch.feed("customer_actions"), MATCH_COLUMNS
    )
    examples = project(
        flag_customers(
            deduplicate_prospects(historical_batch.feed("prospects")), customers
        ),
        "agency_id",
        *PROSPECT_NUMERIC_COLUMNS,
        *_PROSPECT_CATEGORICAL_FEATURES,
        label="is_customer",
        held_out="right(agency_id, 1) IN ('0', '5')",
    )
    scored = _train_and_score(
        examples, PROSPECT_NUMERIC_FEATURES, _PROSPECT_CATEGORICAL_FEATURES, model_dir
    )
    return project(scored, "agency_id", "label", "held_out", "score")


def trade_cancel_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on orders closed in the historical batch, and predict the cancellation probability of those closed later."""
    latest_trades = get_latest_records(
        StagedFeeds(spark, data_dir)["trades"],
        "t_st_id",
        *_ORDER_NUMERIC_FEATURES,
        *_ORDER_CATEGORICAL_FEATURES,
    )
    closed_trades = latest_trades.filter("t_st_id IN ('CMPT', 'CNCL')")
    examples = with_columns(
        closed_trades,
        label="t_st_id = 'CNCL'",
        held_out=f"batch_no <> {HISTORICAL_BATCH}",
    )
    scored = _train_and_score(
        examples, _ORDER_NUMERIC_FEATURES, _ORDER_CATEGORICAL_FEATURES, model_dir
    )
    return project(scored.filter("held_out"), "t_id AS trade_id", "label", "score")


def prospect_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster the prospects from all batches into five segments, using the latest record for each."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    prospects = project(
        StagedFeeds(spark, data_dir)["prospects"],
        "agency_id",
        "batch_no",
        *PROSPECT_NUMERIC_COLUMNS,
    )
    latest_prospects = materialize(
        get_latest_per_key(prospects, ["agency_id"], ["batch_no"])
    )
    Segmentation.learn(latest_prospects, PROSPECT_NUMERIC_FEATURES, segments=5).save(
        spark, model_dir
    )
    return project(
        Segmentation.load(spark, model_dir).assign(latest_prospects),
        "agency_id",
        "segment",
        "distance",
    )


def watch_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    neighbours: int | None = 20,
) -> DataFrame:
    """Recommend ten new symbols per customer, training on the historical batch and evaluating on later ones.

    Each watched symbol contributes to the scores of its ``neighbours`` most similar symbols, or all if None. The report
    compares hits on the test pairs with a model using ten times as many neighbours and with a popularity baseline.
    """
    model_dir = model_dir or create_scratch_folder(spark, "model")
    events = StagedFeeds(spark, data_dir)["watch_history"]
    recommender = Recommender(
        get_watched_pairs(events.filter(f"batch_no = {HISTORICAL_BATCH}")),
        neighbours=neighbours,
    )
    recommender.recommend().write.parquet(f"{model_dir}/recommendations")
    recommendations = spark.read.parquet(f"{model_dir}/recommendations")
    report(
        spark,
        model_dir,
        **recommender.evaluate(
            recommendations,
            get_watched_pairs(events.filter(f"batch_no > {HISTORICAL_BATCH}")),
        ),
    )
    return recommendations


def unusual_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days with anomalous cash or trading activity for the account, ranked for review."""
    feeds = StagedFeeds(spark, data_dir)
    return detect_anomalous_days(
        compute_daily_measures(feeds["cash_transactions"], feeds["trades"])
    )


def _train_and_score(
    examples: DataFrame,
    numbers: Mapping[str, str],
    categorical_columns: Sequence[str],
    model_dir: str | None,
) -> DataFrame:
    """Fit a scorecard on the rows that are not ``held_out``, save it, and score all rows with the reloaded model."""
    spark = examples.sparkSession
    model_dir = model_dir or create_scratch_folder(spark, "model")
    examples = materialize(examples)
    Scorecard.learn(examples.filter("NOT held_out"), numbers, categorical_columns).save(
        spark, model_dir
    )
    scored = Scorecard.load(spark, model_dir).score(examples)
    report(
        spark,
        model_dir,
        held_out_area_under_curve=compute_roc_auc(scored.filter("held_out")),
    )
    return scored
