"""Symbol recommendations using item-based collaborative filtering on customers' watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.keys import with_sequential_keys
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    replicate_rows,
    get_top_n_per_key,
    union_all,
)
from tallyhouse.operators.similarity import find_most_similar_items
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize, materialize_and_count
from tallyhouse.warehouse.watches import WATCH_KEY

# Smoothing term added to a symbol's watcher count, so that 2 out of 2 scores lower than 20 out of 20.
_PRIOR_WATCHERS = 5
_POPULARITY_WEIGHT = 0.3
# Evaluation also tests a model with the neighbour count multiplied by this factor.
_CANDIDATE_GROWTH_FACTOR = 10
_ALL_NEIGHBOURS = 2**40
# Skew threshold: symbols with more watchers, or customers with more symbols, are split across tasks.
_PAIRS_PER_PART = 1_000


class Recommender:
    """An item-neighbourhood model over distinct ``customer_id`` and ``symbol`` pairs.

    A candidate's score is the fraction of a watched symbol's watchers who also watch the candidate, averaged
    over the customer's symbols, plus a weighted global popularity term. Each watched symbol contributes
    to its ``neighbours`` most similar symbols or, if None, to all with at least two watchers in common.
    ``evaluate`` reports the gain from using more neighbours.
    """

    def __init__(self, pairs: DataFrame, count: int = 10, neighbours: int | None = 20):
        self.count = count
        self.neighbours = _ALL_NEIGHBOURS if neighbours is None else neighbours
        self.pairs = materialize(pairs)
        watcher_counts = with_columns(
            aggregate(self.pairs, ["symbol"], watchers="count(*)"), rarity="-watchers"
        )
        (self.customers, self.customer_count), self.symbols, self.similar = (
            run_concurrently(
                pairs.sparkSession,
                [
                    lambda: materialize_and_count(
                        aggregate(self.pairs, ["customer_id"], watched="count(*)")
                    ),
                    lambda: materialize(
                        with_sequential_keys(
                            watcher_counts, "place", ["rarity", "symbol"]
                        )
                    ),
                    lambda: materialize(
                        find_most_similar_items(
                            self.pairs.toDF("user", "item"),
                            _CANDIDATE_GROWTH_FACTOR * self.neighbours,
                        )
                    ),
                ],
            )
        )

    def recommend(self) -> DataFrame:
        """Return the top ``count`` symbols for each customer, excluding those they already watch."""
        return self._best(self.pairs, self.customers, self.neighbours)

    def most_watched(self) -> DataFrame:
        """Return the popularity baseline: the ``count`` most watched symbols that each customer does not watch yet."""
        unwatched = (
            self._popular(self.customers)
            .drop("watched", "watchers")
            .join(self.pairs, WATCH_KEY, "left_anti")
        )
        return get_top_n_per_key(unwatched, ["customer_id"], "place", self.count)

    def evaluate(
        self, recommendations: DataFrame, holdout_pairs: DataFrame
    ) -> dict[str, int]:
        """Count hits for this model, a model with more neighbours, and the popularity baseline.

        Only new pairs whose customer and symbol both appear in the training data are tested.
        """
        eligible_pairs = holdout_pairs.join(
            self.customers, "customer_id", "left_semi"
        ).join(self.symbols, "symbol", "left_semi")
        test_pairs = materialize(
            eligible_pairs.join(self.pairs, WATCH_KEY, "left_anti")
        )
        test_customer_inputs = (
            df.join(test_pairs, "customer_id", "left_semi")
            for df in (self.pairs, self.customers)
        )
        wider_neighbours = _CANDIDATE_GROWTH_FACTOR * self.neighbours
        predictions_by_metric = {
            "found": recommendations,
            "baseline_found": self.most_watched(),
            "wider_found": self._best(*test_customer_inputs, wider_neighbours),
        }
        for name, predictions in predictions_by_metric.items():
            test_pairs = test_pairs.join(
                project(predictions, *WATCH_KEY, **{name: "true"}), WATCH_KEY, "left"
            )
        counts = project(
            test_pairs,
            test_pairs="count(*)",
            **{name: f"count({name})" for name in predictions_by_metric},
        )
        return {
            "neighbours": self.neighbours,
            **counts.first().asDict(),
            "wider_neighbours": wider_neighbours,
        }

    def _best(
        self, pairs: DataFrame, customers: DataFrame, neighbours: int
    ) -> DataFrame:
        """Score candidate symbols and return the top ``count`` for each customer.

        Score contributions far outnumber the pairs, so they carry every column needed for scoring and are shuffled only once.
        """
        top_neighbours = self.similar.filter(f"position <= {neighbours}")
        similarities = project(
            top_neighbours,
            "other",
            symbol="item",
            share=f"in_common / (users + {_PRIOR_WATCHERS})",
        )
        similarities = materialize(
            similarities.join(
                project(self.symbols, "watchers", other="symbol"), "other"
            )
        )
        watched_pairs, pair_count = materialize_and_count(
            pairs.join(self.customers, "customer_id")
        )
        contributions = with_columns(
            many_to_many_join(watched_pairs, similarities, "symbol", _PAIRS_PER_PART),
            symbol="other",
        ).drop("other")
        combined = union_all(
            [
                contributions,
                self._popular(customers).dropna().drop("place"),
                with_columns(watched_pairs, is_watched="true"),
            ]
        )

        (max_contributions,) = top_neighbours.selectExpr(
            "coalesce(sum(users), 0)"
        ).first()
        num_partitions = estimate_task_count(
            pairs.sparkSession,
            min(max_contributions, pair_count * neighbours)
            + pair_count * (self.count + 2),
        )
        salted = with_columns(
            combined, part=f"pmod(xxhash64(symbol), ceil(watched / {_PAIRS_PER_PART}))"
        )
        candidates = aggregate(
            salted.repartition(num_partitions, "customer_id", "part"),
            [*WATCH_KEY, "part"],
            shares="coalesce(sum(CAST(share AS decimal(12,10))), 0)",
            is_new="count(is_watched) = 0",
            watched="max(watched)",
            watchers="max(watchers)",
        )
        scored = with_columns(
            candidates.filter("is_new"),
            score=f"double(shares) / watched + {_POPULARITY_WEIGHT}D * watchers / {max(self.customer_count, 1)}",
        )
        top_candidates = get_top_n_per_key(
            scored, ["customer_id"], "score DESC, symbol", self.count
        )
        return project(top_candidates, "customer_id", "position", "symbol", "score")

    def _popular(self, customers: DataFrame) -> DataFrame:
        """Return enough of the most watched symbols per customer to leave ``count`` after excluding those they watch."""
        customer_ranks = replicate_rows(customers, f"watched + {self.count}", "place")
        rank_limit = aggregate(
            self.customers, [], places=f"max(watched) + {self.count}"
        ).scalar()
        top_symbols = self.symbols.filter(F.expr("place") < rank_limit)
        return customer_ranks.join(
            project(top_symbols, "place", "symbol", "watchers"), "place"
        )
