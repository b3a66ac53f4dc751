"""Watch list analytics: co-watched symbols and watch-to-trade conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.joins import asof_join
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.operators.similarity import find_most_similar_items
from tallyhouse.operators.sizing import materialize_if_large
from tallyhouse.warehouse.trades import get_latest_records
from tallyhouse.warehouse.watches import WATCH_KEY


def get_watched_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``symbol`` pairs for which a watch was ever placed."""
    return project(
        events.filter("w_action = 'ACTV'"), customer_id="w_c_id", symbol="w_s_symb"
    ).distinct()


def find_co_watched_symbols(
    events: DataFrame, top_k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the ``top_k`` most similar symbols for each symbol, based on the overlap of their watchers."""
    similar = find_most_similar_items(
        get_watched_pairs(events).toDF("user", "item"), top_k, min_shared
    )
    return similar.selectExpr(
        "item AS symbol",
        "position",
        "other AS other_symbol",
        "in_common AS shared_watchers",
        "similarity",
    )


def compute_conversion_by_symbol(
    events: DataFrame, records: DataFrame, accounts: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the watch-to-trade conversion rate per symbol.

    A watch converts if the same customer completes a trade in that symbol within the next ``window_days``.
    """
    watches = project(
        events.filter("w_action = 'ACTV'"),
        "seq_no",
        customer_id="w_c_id",
        symbol="w_s_symb",
        moment="w_dts",
    )
    latest = get_latest_records(
        records, "t_st_id", "t_dts", "t_s_symb", "t_ca_id AS account_id"
    )
    completed = latest.filter("t_st_id = 'CMPT'")
    account_owners = materialize_if_large(
        project(accounts.filter("is_current"), "account_id", "customer_id")
    )
    trades = project(
        completed.join(account_owners, "account_id"),
        "customer_id",
        symbol="t_s_symb",
        moment="t_dts",
        traded_at="t_dts",
    )
    with_next_trade = asof_join(
        materialize_if_large(watches.distinct()),
        materialize_if_large(trades),
        WATCH_KEY,
        ["moment"],
        forward=True,
        allow_equal=False,
    )
    seconds_to_trade = seconds_between("moment", "traded_at")
    return aggregate(
        with_columns(
            with_next_trade,
            wait=f"if({seconds_to_trade} <= {window_days * SECONDS_PER_DAY}, {seconds_to_trade}, NULL)",
        ),
        ["symbol"],
        watches="count(*)",
        converted="count(wait)",
        conversion_rate="count(wait) / count(*)",
        mean_hours_to_trade="try_divide(CAST(sum(wait) AS double), 3600 * count(wait))",
    )
