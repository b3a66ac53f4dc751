"""Test that the performance report's partition count scales with the number of months positions stay open."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

from tallyhouse.analytics.performance import compute_monthly_performance
from tallyhouse.operators.sizing import TASK_ROWS_SETTING
from tallyhouse.session import with_settings
from tests.helpers import make_df, moment


def test_few_long_held_positions_are_distributed_across_partitions(spark):
    months = [
        datetime.date(2020 + offset // 12, 1 + offset % 12, 1) for offset in range(25)
    ]
    metadata = [{"batch_no": 1, "seq_no": seq_no} for seq_no in range(40)]
    quotes = [
        metadata[n] | {"dm_s_symb": "A", "dm_date": date, "dm_close": Decimal(9 + n)}
        for n, date in enumerate(months)
    ]
    trades = [
        metadata[n]
        | {"t_id": n, "t_ca_id": n, "t_s_symb": "A", "t_dts": moment("2020-01-01")}
        for n in range(40)
    ]
    holding_changes = [
        metadata[n] | {"hh_t_id": n, "hh_before_qty": 0, "hh_after_qty": n + 1}
        for n in range(40)
    ]
    with with_settings(spark, {TASK_ROWS_SETTING: "50"}):
        report_df = compute_monthly_performance(
            make_df(spark, "holding_history", holding_changes),
            make_df(spark, "trades", trades),
            make_df(spark, "daily_market", quotes),
        )
        rows = report_df.selectExpr(
            "account_id", "month_start", "gain", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, month, n + 1) for n in range(40) for month in months[1:]
    ]
    assert max(Counter(row.task for row in rows).values()) <= 100
