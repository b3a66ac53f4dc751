"""Tests for approximate queries against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.plain_sql import with_dependency_ctes
from tallyhouse.sources.feeds import FACT_FEEDS
from tests.helpers import run_sql, values


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _get_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def _assert_last_column_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in sorted(estimated)] == [row[:-1] for row in exact]
    assert [row[-1] for row in sorted(estimated)] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_active_accounts(spark, data_dir):
    exact_sql = """SELECT period, count(*), count(DISTINCT ct_ca_id) FROM (
        SELECT ct_ca_id, unnest([strftime(ct_dts, '%Y-%m'), strftime(ct_dts, '%Y'), 'all']) AS period
        FROM cash_transactions
    ) GROUP BY period"""
    estimated = values(
        QUERIES["approx_active_accounts"](spark, data_dir),
        "period",
        "transactions",
        "active_accounts",
    )
    _assert_last_column_close(estimated, _get_exact_rows(exact_sql, data_dir))


def test_feed_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{feed}', batch_no, name, count(*), count(*) - count(cell), count(DISTINCT cell)
            FROM (SELECT batch_no, COLUMNS(* EXCLUDE (batch_no))::VARCHAR FROM {feed})
            UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (batch_no)))) GROUP BY ALL"""
        for feed in FACT_FEEDS
    )
    profile = QUERIES["approx_feed_profile"](spark, data_dir)
    _assert_last_column_close(
        values(profile, *profile.columns), _get_exact_rows(exact_sql, data_dir)
    )


def test_hot_keys(spark, data_dir):
    hot_keys = QUERIES["approx_hot_keys"](spark, data_dir).collect()
    assert len({row.source_column for row in hot_keys}) == 4
    for source in {row.source_column for row in hot_keys}:
        counts = dict(
            _get_exact_rows(
                f"SELECT {source}::VARCHAR, count(*) FROM {source.partition('.')[0]} GROUP BY ALL",
                data_dir,
            )
        )
        total, reported = sum(counts.values()), {
            row.key_text: row for row in hot_keys if row.source_column == source
        }
        assert {
            key for key, row_count in counts.items() if row_count >= total / 100
        } <= reported.keys()
        for key, row in reported.items():
            assert row.table_rows == total and counts[key] >= total / 200
            assert abs(row.estimated_rows - counts[key]) <= total / 1000


def test_trade_value_quantiles(spark, data_dir):
    exact_sql = with_dependency_ctes(
        """SELECT date_trunc('month', t_dts)::DATE, t_tt_id, list_sort(list(t_trade_price::DECIMAL(20, 2) * t_qty))
           FROM latest_trade_records WHERE t_st_id = 'CMPT' AND t_trade_price IS NOT NULL GROUP BY ALL"""
    )
    estimated = sorted(
        QUERIES["approx_trade_value_quantiles"](spark, data_dir).collect()
    )
    for row, (month, trade_type, sorted_values) in zip(
        estimated, _get_exact_rows(exact_sql, data_dir), strict=True
    ):
        assert (
            row.month_start,
            row.type_code,
            row.trade_count,
            row.max_value,
        ) == (month, trade_type, len(sorted_values), sorted_values[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank_tolerance = 0.001 * len(sorted_values) + 1
            assert value in sorted_values
            assert (
                bisect_left(sorted_values, value) + 1 - rank_tolerance
                <= quantile * len(sorted_values)
                <= bisect_right(sorted_values, value) + rank_tolerance
            )
