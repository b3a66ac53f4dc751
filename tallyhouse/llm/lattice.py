"""Subword segmentation: build each word's lattice with a join, then run the Viterbi algorithm as a SQL fold.

A unigram model scores the edges and selects the highest-scoring path. A BPE model scores the
transitions: its result is the only path on which no two adjacent pieces would have been merged across
their boundary (Berglund and van der Merwe, 2023). Any such merge is itself an edge of the lattice, so
the same fold finds that path by rejecting the blocked transitions.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import let
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.relational import aggregate, with_columns, project


class _ScoringStrategy(NamedTuple):
    """SQL fragments that fold an edge ``e`` into ``best``, the last edge of the best path to each position so far."""

    shortest: int  # minimum edge length in characters; a position that no edge reaches ends a single character
    fields: tuple[str, ...]  # fields of the edge struct
    loses: str
    extended: str
    empty: str
    finished: str  # converts ``best`` to an array of edges


_PATH_SCORE = "coalesce(get(best, e.start).score, 0) + e.score"
_EDGE_SCORING = _ScoringStrategy(
    shortest=1,
    fields=("stop", "start", "id", "score"),
    loses=f"size(best) > e.stop AND {_PATH_SCORE} <= best[e.stop].score",
    extended=f"""array_insert(slice(best, 1, e.stop), e.stop + 1,
        struct(e.number, e.stop, e.start, e.id, {_PATH_SCORE} AS score))""",
    empty="slice(ordered, 1, 0)",
    finished="best",
)

# An edge ``c`` spanning the start of ``e`` blocks it if ``c`` is merged while both its halves are still symbols.
# Exactly one path reaches each position, so a single character needs neither an edge nor a check.
# Spark copies ``best`` at every step, so it stores only edge indices.
_PREVIOUS_EDGE = "get(ordered, get(best, e.start))"
_TRANSITION_SCORING = _ScoringStrategy(
    shortest=2,
    fields=("stop", "start", "id", "rank", "heads", "tails"),
    loses=f"""size(best) > e.stop OR e.start > 0
        AND exists(ordered, c -> c.stop > e.start AND (c.start < e.start AND (c.stop <= e.stop
            AND c.rank <= e.heads[c.stop - e.start - 1]
            AND if({_PREVIOUS_EDGE}.rank IS NULL, c.start = e.start - 1,
                   c.start >= {_PREVIOUS_EDGE}.start AND c.rank < {_PREVIOUS_EDGE}.tails[e.start - c.start - 1]))))""",
    extended="array_insert(best, e.stop + 1, e.number)",
    empty="CAST(array() AS ARRAY<INT>)",
    finished="transform(best, number -> get(ordered, number))",
)


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each distinct, non-empty ``word``. Input already partitioned by word is not shuffled.

    The fold is intended for words a few pieces long; ``llm.long_words`` applies it to longer ones in sections.
    """
    ids_expr = viterbi_forward(
        vocabulary, path_ids(vocabulary, backtrack_stops("0", "length(word)"))
    )
    return project(with_lattices(words, vocabulary), *words.columns, ids=ids_expr)


def with_lattices(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each ``word``'s lattice ``edges`` and the ``characters`` map used by ``path_ids``. Rows must be distinct."""
    scoring = _get_scoring_strategy(vocabulary)
    pieces = words.sparkSession.createDataFrame(vocabulary.piece_table())
    min_start, max_start = (
        f"greatest(stop - {size}, 0)"
        for size in (vocabulary.longest_piece(), scoring.shortest)
    )
    # Spark sorts the edges to group them, which takes a single pass if they are generated in word order.
    stops = project(
        words.sortWithinPartitions(*words.columns),
        "*",
        stop="explode(sequence(1, length(word)))",
    )
    spans = project(stops, "*", start=f"explode(sequence({min_start}, {max_start}))")
    substrings = with_columns(spans, piece="substring(word, start + 1, stop - start)")

    # An out-of-vocabulary character also gets an edge, with a lower score than any piece.
    edges = with_columns(
        substrings.join(pieces.hint("broadcast"), "piece", "left").filter(
            "id IS NOT NULL OR stop - start = 1"
        ),
        score=f"coalesce(double(score), {min(score for _, score in vocabulary.pieces.values()) - 10}D)",
    )
    lattices = aggregate(
        edges, words.columns, edges=f"collect_list(struct({', '.join(scoring.fields)}))"
    )
    char_ids_json = json.dumps(
        {
            piece: [piece_id]
            for piece, (piece_id, _) in vocabulary.pieces.items()
            if len(piece) == 1
        }
    )
    return lattices.withColumn(
        "characters", F.from_json(F.lit(char_ids_json), "map<string, array<int>>")
    )


def viterbi_forward(vocabulary: Vocabulary, body: str, edges: str = "edges") -> str:
    """Fold the edges in ``stop`` order. ``body`` can use ``winners``, the best path's last edge at each position."""
    scoring = _get_scoring_strategy(vocabulary)
    fields = ", ".join(f"e.{name}" for name in scoring.fields)
    merge_expr = f"(best, e) -> if({scoring.loses}, best, {scoring.extended})"
    return let(
        body,
        # Collected structs are packed and the fold reads each field many times, so rebuild them to unpack only once.
        ordered=f"transform(sort_array({edges}), (e, n) -> struct(n AS number, {fields}))",
        winners=f"aggregate(ordered, {scoring.empty}, {merge_expr}, best -> {scoring.finished})",
    )


def backpointer(position: str) -> str:
    """Return SQL for the start offset of the last piece on the best path to ``position``."""
    return f"coalesce(get(winners, {position}).start, {position} - 1)"


def backtrack_stops(origin: str, end: str) -> str:
    """Return SQL for the stop offset of each piece on the best path, backtracking through ``winners`` from ``end``."""
    merge_expr = f"(trail, place) -> if(place = trail[0], array_prepend(trail, {backpointer('place')}), trail)"
    return f"aggregate(sequence({end}, {origin} + 1), array({end}), {merge_expr}, trail -> slice(trail, 2, size(trail)))"


def path_ids(vocabulary: Vocabulary, stops: str) -> str:
    """Return SQL for the ids of the pieces ending at ``stops``. Out-of-vocabulary characters use byte fallback."""
    character = "substring(word, stop, 1)"
    hex_bytes = f"regexp_extract_all(hex({character}), '..', 0)"
    byte_ids = f"transform({hex_bytes}, byte -> {vocabulary.first_byte_id} + int(conv(byte, 16, 10)))"
    char_ids = f"coalesce(try_element_at(characters, {character}), {byte_ids})"
    return f"flatten(transform({stops}, stop -> if(get(winners, stop).id IS NULL, {char_ids}, array(winners[stop].id))))"


def _get_scoring_strategy(vocabulary: Vocabulary) -> _ScoringStrategy:
    return _TRANSITION_SCORING if vocabulary.by_merges else _EDGE_SCORING
