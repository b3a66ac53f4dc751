"""Tests for trade and trade history reconciliation, which aggregates row counts across all inputs together."""

from __future__ import annotations

from tallyhouse.operators.relational import union_all
from tallyhouse.quality.completeness import _reconcile_trade_history, _reconcile_trades
from tallyhouse.session import with_settings
from tallyhouse.storage.store import TableStore
from tests.helpers import make_df, get_physical_plan, values


def test_reconciliation_shuffles_twice_for_trades_and_once_for_history(spark, tmp_path):
    draft = TableStore(spark, str(tmp_path)).snapshot().next_draft()
    draft.upsert(
        "dim_trade",
        make_df(spark, "trade_id bigint, batch_no int", [(1, 1), (4, 2)]),
        ["trade_id"],
    )
    snapshot = draft.commit()
    source_rows = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (4, 2),
        (4, 2),
        (None, 1),
    ]
    trades_df = make_df(spark, "t_id bigint, batch_no int", source_rows)
    history_df = make_df(spark, "th_t_id bigint", [(1,), (1,), (3,), (9,), (None,)])

    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trade_counts_df, history_counts_df = (
            union_all(reconcile(trades_df, history_df, snapshot))
            for reconcile in (_reconcile_trades, _reconcile_trade_history)
        )
        batch_counts_df = (
            trade_counts_df.groupBy("batch_no")
            .sum("inserted", "merged", "unmatched")
            .fillna(0)
        )
        assert sorted(map(tuple, batch_counts_df.collect())) == [
            (1, 1, 1, 3),
            (2, 1, 1, 0),
        ]
        assert values(
            history_counts_df.groupBy().sum("merged", "unmatched").toDF("m", "u"),
            "m",
            "u",
        ) == [(2, 2)]
        assert [
            get_physical_plan(df).count("Exchange hashpartitioning")
            for df in (trade_counts_df, history_counts_df)
        ] == [2, 1]
