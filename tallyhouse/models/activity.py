"""Anomaly detection for account-days with unusually high cash or trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.analytics.cash import compute_daily_flows
from tallyhouse.functions.dates import date_of
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.operators.scan import with_rank
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.trades import get_latest_records

# Weight of the global prior, in days, when estimating an account's mean and standard deviation.
_MEAN_PRIOR_DAYS = 1
_STDDEV_PRIOR_DAYS = 4
# On the log scale. Without this floor, a second payment would be flagged on an account that always has one.
_MIN_STDDEV = 0.5


def compute_daily_measures(
    transactions: DataFrame, trade_records: DataFrame
) -> DataFrame:
    """Return one row per account, ``activity_date`` and ``measure`` with a positive ``observed`` value."""
    daily_cash = project(
        compute_daily_flows(transactions),
        "account_id",
        activity_date="balance_date",
        money_in="credits",
        money_out="debits",
        payments="transactions",
    )
    latest_trades = get_latest_records(
        trade_records,
        "t_ca_id AS account_id",
        f"{date_of('t_dts')} AS activity_date",
        "t_qty",
        "t_trade_price",
        "t_bid_price",
    )
    key_columns = ["account_id", "activity_date"]
    daily_trading = aggregate(
        latest_trades,
        key_columns,
        orders="count(*)",
        order_value="sum(abs(coalesce(t_trade_price, t_bid_price) * t_qty))",
    )
    measures = daily_cash.unpivot(key_columns, None, "measure", "observed").unionByName(
        daily_trading.unpivot(key_columns, None, "measure", "observed")
    )
    return with_columns(measures, observed="CAST(observed AS decimal(28,2))").filter(
        "observed > 0"
    )


def detect_anomalous_days(measures: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Rank the account-days on which any measure has a z-score of at least ``min_score``.

    The baseline is a leave-one-out estimate per account and measure, computed on a log scale over active
    days, so an outlier cannot inflate its own baseline. It is shrunk towards the global statistics, which
    dominate for accounts with little history. Each day is reported with its highest-scoring measure.
    """
    log_measures = materialize(with_columns(measures, level="ln(observed)"))
    global_stats = aggregate(
        log_measures,
        ["measure"],
        common_level="avg(level)",
        common_variance="var_pop(level)",
    )
    account_window = "OVER (PARTITION BY account_id, measure)"
    leave_one_out_stats = with_columns(
        log_measures.join(global_stats.hint("broadcast"), "measure"),
        history_days=f"count(*) {account_window} - 1",
        total=f"sum(level) {account_window} - level",
        squares=f"sum(level * level) {account_window} - level * level",
    )
    baselines = with_columns(
        leave_one_out_stats,
        usual_level=f"(total + {_MEAN_PRIOR_DAYS} * common_level) / (history_days + {_MEAN_PRIOR_DAYS})",
        variance=f"""(squares - total * total / greatest(history_days, 1) + {_STDDEV_PRIOR_DAYS} * common_variance)
                     / (greatest(history_days - 1, 0) + {_STDDEV_PRIOR_DAYS})""",
    )
    scored = with_columns(
        baselines,
        score=f"round((level - usual_level) / sqrt(greatest(variance, {_MIN_STDDEV**2})), 4)",
        usual="CAST(exp(usual_level) AS decimal(28,2))",
    )
    anomalous_days = aggregate(
        scored.filter(f"score >= {min_score}"),
        ["account_id", "activity_date"],
        worst="max(struct(score, measure, observed, usual, history_days))",
        unusual_measures="count(*)",
    )
    flagged = materialize(
        project(
            anomalous_days, "account_id", "activity_date", "worst.*", "unusual_measures"
        )
    )
    return with_rank(flagged, "review_rank", [], "score")
