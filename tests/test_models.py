"""Model tests: holdout accuracy, reproducibility, and sparse or degenerate training data."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal
from itertools import product

import numpy
import pytest

from tallyhouse.models import queries, recommendations
from tallyhouse.models.activity import compute_daily_measures, detect_anomalous_days
from tallyhouse.models.recommendations import Recommender
from tallyhouse.models.scorecard import Scorecard
from tallyhouse.models.segments import Segmentation
from tallyhouse.session import with_settings
from tests.helpers import make_df, moment, run_sql, values


def _compute_auc(scored_pdf) -> float:
    num_positive = scored_pdf.label.sum()
    num_negative = (~scored_pdf.label).sum()
    return (
        (
            scored_pdf.score.rank()[scored_pdf.label].sum()
            - num_positive * (num_positive + 1) / 2
        )
        / num_positive
        / num_negative
    )


def _read_report(report_dir) -> dict:
    return json.loads((report_dir / "report.json").read_text())


def test_conversion_model_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    scored_pdf = (
        queries.prospect_conversion_model(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf.agency_id.is_unique and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.held_out == scored_pdf.agency_id.str.endswith(("0", "5"))).all()
    auc = _compute_auc(scored_pdf[scored_pdf.held_out])
    assert auc > 0.72 and _read_report(tmp_path)[
        "held_out_area_under_curve"
    ] == pytest.approx(auc)


def test_cancel_model_ranks_later_orders_and_is_calibrated(spark, large_dir, tmp_path):
    scored_pdf = (
        queries.trade_cancel_model(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf.trade_id.is_unique and _compute_auc(scored_pdf) > 0.8
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), abs=0.02)


def test_scorecard_handles_edge_case_inputs(spark):
    schema = "x int, same int, code string, label boolean"
    numeric_features = {"x": "double(x)", "same": "double(same)"}
    train_df = make_df(
        spark, schema, [(n, 1, "it's" if n > 5 else "\\", n > 5) for n in range(12)]
    )
    test_df = make_df(
        spark,
        schema,
        [(None, None, None, True), (0, 9, "new", True), (2**31 - 1, 1, "it's", True)],
    )
    middle, low, high = values(
        Scorecard.learn(train_df, numeric_features, ["code"]).score(test_df),
        "score",
        by="x",
    )
    assert 0 <= low < middle < high <= 1
    for degenerate_df in (train_df.where("label"), train_df.limit(0)):
        assert (
            len(
                set(
                    values(
                        Scorecard.learn(
                            degenerate_df, numeric_features, ["code"]
                        ).score(test_df),
                        "score",
                    )
                )
            )
            == 1
        )


def test_rarest_category_affects_score(spark, tmp_path):
    rows = [
        (n % 7, f"c{code}", code in (39, 59) or n % 4 == 0)
        for code in range(60)
        for n in range(100 - code)
    ]
    train_df = make_df(
        spark, "x int, code string, label boolean", [*rows, (1, None, False)]
    )
    Scorecard.learn(train_df, {"x": "double(x)"}, ["code"]).save(spark, str(tmp_path))
    scores = dict(
        values(
            Scorecard.load(spark, str(tmp_path)).score(train_df.where("x = 3")),
            "code",
            "score",
        )
    )
    assert scores.pop("c39") > 0.9 and scores.pop("c59") > 0.9
    assert list(scores.values()) == pytest.approx([0.25] * 58, abs=0.03)


def test_segments_are_compact_and_distances_exact(spark, large_dir):
    segments_pdf = (
        queries.prospect_segments(spark, large_dir)
        .toArrow()
        .to_pandas()
        .sort_values("agency_id")
    )
    features_sql = """SELECT nullif(age, 0), nullif(credit_rating, 0), number_cars, number_children, number_credit_cards,
                       ln(1 + nullif(income, 0)), ln(1 + nullif(net_worth, 0))
                FROM prospects QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY batch_no DESC) = 1
                ORDER BY agency_id"""
    features_pdf = run_sql(features_sql, large_dir).to_pandas()
    points = (
        ((features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    segments = segments_pdf.segment.to_numpy()
    centroids = numpy.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = numpy.linalg.norm(points[:, None] - centroids, axis=2)
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[numpy.arange(len(points)), segments], abs=1e-6
    )
    assert (distances.argmin(axis=1) == segments).mean() > 0.99
    assert (segments_pdf.distance**2).sum() < 0.4 * (points**2).sum()


def test_segmentation_handles_fewer_points_than_segments(spark):
    df = make_df(spark, "x int", [(1,), (1,), (9,), (None,)])
    assigned_df = Segmentation.learn(df, {"x": "double(x)"}, 5).assign(df)
    assert values(assigned_df, "segment", by="x") == [1, 0, 0, 2]
    assert (
        Segmentation.learn(df.limit(0), {"x": "double(x)"}, 5)
        .assign(df.limit(0))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trade_cancel_model,
        queries.prospect_segments,
        queries.watch_recommendations,
    ],
)
def test_results_are_independent_of_partitioning(spark, awkward_dir, query):
    expected = sorted(query(spark, awkward_dir).collect())
    with with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert expected and sorted(query(spark, awkward_dir).collect()) == expected


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    recommendations_pdf = (
        queries.watch_recommendations(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    pairs_sql = "SELECT DISTINCT w_c_id, w_s_symb FROM watch_history WHERE w_action = 'ACTV' AND batch_no {}"
    train_pairs, test_pairs = (
        {
            tuple(row.values())
            for row in run_sql(pairs_sql.format(condition), large_dir).to_pylist()
        }
        for condition in ("= 1", "> 1")
    )
    recommended_pairs = set(
        zip(recommendations_pdf.customer_id, recommendations_pdf.symbol)
    )
    assert (
        len(recommended_pairs)
        == len(recommendations_pdf)
        == 10 * len({customer for customer, _ in train_pairs})
    )
    assert not recommended_pairs & train_pairs
    assert (
        recommendations_pdf.sort_values("position")
        .groupby("customer_id")
        .score.diff()
        .dropna()
        <= 0
    ).all()
    report = _read_report(tmp_path)
    assert (
        report["found"]
        == len(recommended_pairs & test_pairs)
        > 1.5 * report["baseline_found"]
        > 0
    )


def test_unlimited_neighbours_score_every_co_watched_symbol(spark):
    symbols = [f"S{i:03}" for i in range(250)]
    pairs_df = make_df(
        spark,
        "customer_id bigint, symbol string",
        [(3, "S000"), *product((1, 2), symbols)],
    )
    for neighbours, distinct_scores in ((20, 2), (None, 1)):
        scores = values(Recommender(pairs_df, 300, neighbours).recommend(), "score")
        assert (len(scores), len(set(scores))) == (249, distinct_scores)


def test_splitting_customers_and_symbols_into_chunks_preserves_scores(
    spark, monkeypatch
):
    pairs = [
        (customer, f"S{n}")
        for customer, n in product(range(12), range(15))
        if (customer + 1) * (n + 2) % 7 < 3
    ]
    recommender = Recommender(
        make_df(spark, "customer_id bigint, symbol string", pairs), count=3
    )
    expected = sorted(recommender.recommend().collect())
    monkeypatch.setattr(recommendations, "_PAIRS_PER_PART", 2)
    assert expected and sorted(recommender.recommend().collect()) == expected


def test_recommends_only_unwatched_symbols_when_few_remain(spark):
    pairs = (
        [(1, symbol) for symbol in "ABCDE"]
        + [(2, symbol) for symbol in "ABCD"]
        + [(3, "E")]
    )
    recommendations_df = Recommender(
        make_df(spark, "customer_id bigint, symbol string", pairs), count=3
    ).recommend()
    assert values(recommendations_df, "customer_id", "position", "symbol") == [
        (2, 1, "E"),
        (3, 1, "A"),
        (3, 2, "B"),
        (3, 3, "C"),
    ]


def test_evaluation_reports_hits_lost_to_neighbour_limit(spark):
    watchlists = ["AB"] * 6 + ["AC"] * 4 + ["P"] * 8
    schema = "customer_id bigint, symbol string"
    pairs_df = make_df(
        spark,
        schema,
        [
            (customer, symbol)
            for customer, watchlist in enumerate(watchlists)
            for symbol in watchlist
        ],
    )
    recommender = Recommender(pairs_df, count=1, neighbours=1)
    report = recommender.evaluate(
        recommender.recommend(), make_df(spark, schema, [(0, "C")])
    )
    assert [
        report[name]
        for name in ("test_pairs", "found", "wider_found", "baseline_found")
    ] == [1, 0, 1, 0]


def test_anomaly_detection_uses_per_account_baseline(spark):
    start = moment("2022-01-01")
    payments = [
        (account, day_offset, base_amount + day_offset % 7)
        for account, base_amount in ((1, 20), (2, 4_000))
        for day_offset in range(150)
    ]
    payments += [(1, 200, 4_000), (2, 200, 4_000), (2, 201, None)] + [
        (2, 202, 150)
    ] * 25
    rows = [
        {
            "seq_no": seq_no,
            "ct_ca_id": account,
            "ct_dts": start + datetime.timedelta(day_offset),
            "ct_amt": amount and Decimal(amount),
        }
        for seq_no, (account, day_offset, amount) in enumerate(payments)
    ]
    anomalies_df = detect_anomalous_days(
        compute_daily_measures(
            make_df(spark, "cash_transactions", rows + rows[:1] * 30),
            make_df(spark, "trades", []),
        )
    )
    assert values(anomalies_df, "review_rank", "account_id", "measure", "observed") == [
        (1, 1, "money_in", 4_000),
        (2, 2, "payments", 25),
    ]
