"""Exact top-k BM25 search (Robertson and Zaragoza, 2009) in integer arithmetic, over ``llm.lexical_index``.

Spark joins the query terms to the index, sums their document frequencies, and co-locates the matching
rows of each segment. Within a segment, each query computes an upper bound on its score per stratum from the
first runs alone, then visits the strata by descending bound until none can enter its top k. Each task carries
its top-k heaps across segments, so it prunes progressively more, and Spark merges the results of all tasks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import iter_groups
from tallyhouse.llm.corpus import NULL_ID_SENTINEL, checkpoint, checkpoint_and_count
from tallyhouse.llm.lexical_index import SEGMENT_TERM
from tallyhouse.llm.words import tokenize
from tallyhouse.operators.relational import aggregate, project, get_top_n_per_key

# Maximum number of (query, term) pairs to broadcast; larger inputs use a shuffle join.
_MAX_BROADCAST_TERMS = 1_000_000


class TopKCollector:
    """Collects the top-k documents for one query. ``floor`` is the minimum score that can still qualify."""

    def __init__(self, size: int):
        self.size, self.floor = size, 1
        self._heap: list[tuple[int, int]] = []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        top_indices = np.lexsort((ids, -scores))[: self.size]
        for score, doc_id in zip(
            scores[top_indices].tolist(), ids[top_indices].tolist(), strict=True
        ):
            (heapq.heappush if len(self._heap) < self.size else heapq.heappushpop)(
                self._heap, (score, -doc_id)
            )
        if len(self._heap) == self.size:
            self.floor = self._heap[0][0]

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return ((-negated_id, score) for score, negated_id in self._heap)


class IndexSegment:
    """A subset of the rows of one index segment. A *posting list* holds one term's postings in one stratum."""

    def __init__(self, rows: pa.Table, saturation_tenths: int):
        runs = rows["runs"].combine_chunks()
        m, tf, postings = runs.flatten().flatten()
        row_indices, m, tf, run_sizes = (
            column.to_numpy()
            for column in (runs.value_parent_indices(), m, tf, postings.value_lengths())
        )
        impacts = 10**9 * tf // (1000 * tf + saturation_tenths * m)
        first_runs = np.flatnonzero(
            np.diff(row_indices, prepend=-1) | np.diff(m, prepend=-1)
        )

        self._doc_ids = rows["doc_ids"].combine_chunks().flatten().to_numpy()
        self._places = postings.flatten().to_numpy()
        self._impacts = np.repeat(impacts, run_sizes)
        self._lists_of_row = row_indices[first_runs].searchsorted(
            np.arange(len(rows) + 1)
        )
        self._postings_of_list = np.append(
            (np.cumsum(run_sizes) - run_sizes)[first_runs], len(self._places)
        )
        self._top_impacts = impacts[first_runs]
        self._normalisers, self._strata = np.unique(m[first_runs], return_inverse=True)

    def search(
        self, row_indices: np.ndarray, weights: np.ndarray, top: TopKCollector
    ) -> int:
        """Update ``top`` for a query given as term rows and their weights. Return the number of strata visited."""
        posting_lists, weights = _expand_group_ranges(
            self._lists_of_row, row_indices, weights
        )
        strata = self._strata[posting_lists]
        upper_bounds = np.zeros(len(self._normalisers), np.int64)
        np.add.at(upper_bounds, strata, weights * self._top_impacts[posting_lists])
        for n_visited, stratum in enumerate(np.argsort(-upper_bounds)):
            if upper_bounds[stratum] < top.floor:
                return n_visited
            in_stratum = strata == stratum
            postings, posting_weights = _expand_group_ranges(
                self._postings_of_list, posting_lists[in_stratum], weights[in_stratum]
            )
            scores = np.zeros(len(self._doc_ids), np.int64)
            np.add.at(
                scores,
                self._places[postings],
                posting_weights * self._impacts[postings],
            )
            if len(candidates := np.flatnonzero(scores >= top.floor)):
                top.offer(scores[candidates], self._doc_ids[candidates])
        return len(upper_bounds)


def search(
    index: DataFrame,
    items: DataFrame,
    top: int = 10,
    saturation_tenths: int = 8,
    block_items: int = 1000,
) -> DataFrame:
    """Return the ``top`` documents for each ``item_id`` and ``text`` as ``rank`` (1-based), ``doc_id`` and ``score``.

    A term found in ``df`` of ``N`` documents has weight ``floor(1000 * ln((N + 1) / (df + 0.5)))``. Its impact
    in a document is ``10 ** 9 * tf // (1000 * tf + saturation_tenths * m)``, and the score sums weight times
    impact over the item's terms, including repeats. Only positive scores are returned, so an item that is null,
    empty or entirely out of vocabulary produces no rows. Ties are broken by ``doc_id``, nulls last.

    Items are deduplicated, and different texts with the same id (including null) are ranked separately. Other
    columns are ignored. Items are searched against the index in blocks of about ``block_items``.
    """
    if top < 1:
        raise ValueError("A list needs at least one place.")
    distinct_items = items.select("item_id", "text").distinct()
    queries, n_queries = checkpoint_and_count(
        project(distinct_items, "*", query="monotonically_increasing_id()")
    )
    terms = project(
        queries,
        "query",
        term=f"explode(array_append({tokenize('text')}, '{SEGMENT_TERM}'))",
    )
    terms, n_terms = checkpoint_and_count(
        aggregate(terms, ["query", "term"], repeats="count(*)")
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return df.hint("broadcast") if n_terms <= _MAX_BROADCAST_TERMS else df

    filtered_index = index.join(
        maybe_broadcast(terms.select("term").distinct()), "term", "left_semi"
    )
    doc_frequencies = checkpoint(
        aggregate(filtered_index, ["term"], df="sum(n_documents)")
    )
    (n_documents,) = (
        doc_frequencies.filter(f"term = '{SEGMENT_TERM}'")
        .selectExpr("coalesce(sum(df), 0)")
        .first()
    )
    weighted_terms = project(
        terms.join(doc_frequencies, "term"),
        "query",
        "term",
        block=f"pmod(xxhash64(query), {n_queries // block_items + 1})",
        weight=f"repeats * floor(1000D * ln({2 * n_documents + 2}D / (2 * df + 1)))",
    )
    queries_by_term = aggregate(
        weighted_terms, ["block", "term"], askers="collect_list(struct(query, weight))"
    )

    matched = index.join(maybe_broadcast(queries_by_term), "term").select(
        "block", "segment", "runs", "doc_ids", "askers"
    )
    candidates = (
        matched.repartition("block", "segment")
        .sortWithinPartitions("block", "segment")
        .mapInArrow(
            partial(_search_segments, top, saturation_tenths),
            "query long, id long, score long",
        )
    )
    ranked = get_top_n_per_key(candidates, ["query"], "score DESC, id", top).join(
        queries.select("query", "item_id"), "query"
    )
    return project(
        ranked,
        "item_id",
        rank="position",
        doc_id=f"nullif(id, {NULL_ID_SENTINEL}L)",
        score="score",
    )


def _search_segments(
    top: int, saturation_tenths: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, segments in groupby(
        iter_groups(batches, "block", "segment"), lambda rows: rows["block"][0]
    ):
        collectors = defaultdict(partial(TopKCollector, top))
        for rows in segments:
            segment, term_queries = (
                IndexSegment(rows, saturation_tenths),
                rows["askers"].combine_chunks(),
            )
            query_ids, weights = (
                field.to_numpy() for field in term_queries.flatten().flatten()
            )
            row_indices = term_queries.value_parent_indices().to_numpy()
            order = np.argsort(query_ids)
            for group in np.split(order, np.flatnonzero(np.diff(query_ids[order])) + 1):
                segment.search(
                    row_indices[group],
                    weights[group],
                    collectors[int(query_ids[group[0]])],
                )
        results = np.array(
            [
                (query_id, *hit)
                for query_id, collector in collectors.items()
                for hit in collector
            ],
            np.int64,
        )
        yield pa.record_batch(
            list(results.reshape(-1, 3).T.copy()), names=["query", "id", "score"]
        )


def _expand_group_ranges(
    offsets: np.ndarray, groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate each group's ``range(offsets[group], offsets[group + 1])``, and repeat its value once per index."""
    starts = offsets[groups]
    sizes = offsets[groups + 1] - starts
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts)), values.repeat(sizes)
