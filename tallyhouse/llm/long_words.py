"""Exact subword encoding of arbitrarily long words, in linear time and in parallel across tasks.

Each word is split into sections twice as long as the longest piece. The best path enters a section through
the piece that covers its first character, and there are only a few such pieces. The lattice of each distinct
section is therefore folded once from each of their start offsets, which yields every *crossing*: the best path
from one entry piece to an entry piece of the next section. The word's path is the best chain of crossings.
For a BPE model only one chain exists, since adjacent crossings share a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import iter_groups
from tallyhouse.llm.corpus import checkpoint
from tallyhouse.llm.lattice import (
    path_ids,
    backtrack_stops,
    backpointer,
    with_lattices,
    viterbi_forward,
)
from tallyhouse.llm.spans import let
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.relational import aggregate, project

# A section's text with up to one maximum piece length of context on each side, and the section's offsets within it.
_SECTION_KEY = ["word", "begins", "ends"]

# Sentinel for the piece before a word's first section and after its last.
_OUTSIDE_SECTION = 0


def encode_long_words(
    words: DataFrame, vocabulary: Vocabulary, n_partitions: int
) -> DataFrame:
    """Add the token ``ids`` of each distinct ``word``. The result matches a single fold over its full lattice."""
    keyed = project(words, "*", word_key="xxhash64(word)")
    sections = checkpoint(_split_into_sections(keyed, vocabulary.longest_piece()))
    lattices = with_lattices(
        sections.select(*_SECTION_KEY).repartition(n_partitions, "word").distinct(),
        vocabulary,
    )
    section_paths = checkpoint(
        project(lattices, *_SECTION_KEY, crossings=_section_paths_expr(vocabulary))
    )
    encoded = (
        sections.join(section_paths, _SECTION_KEY)
        .select("word_key", "numbers", "crossings")
        .repartition("word_key")
        .sortWithinPartitions("word_key")
        .mapInArrow(_stitch_section_paths, "word_key long, ids array<int>")
    )
    return keyed.join(encoded, "word_key").drop("word_key")


def _split_into_sections(words: DataFrame, max_piece_length: int) -> DataFrame:
    """Return each word's distinct sections, with the indices where they occur as ``numbers``. Periodic words have few."""
    section_expr = let(
        "struct(_before || _part || _after AS word, length(_before) AS begins, length(_before || _part) AS ends)",
        _before=f"coalesce(right(get(_parts, _number - 1), {max_piece_length}), '')",
        _after=f"coalesce(left(get(_parts, _number + 1), {max_piece_length}), '')",
    )
    parts_expr = f"regexp_extract_all(word, '(?s).{{1,{2 * max_piece_length}}}', 0)"
    sections_expr = let(
        f"transform(_parts, (_part, _number) -> {section_expr})", _parts=parts_expr
    )
    exploded = words.selectExpr(
        "word_key", f"posexplode({sections_expr}) AS (number, section)"
    ).select("*", "section.*")
    return aggregate(
        exploded, ["word_key", *_SECTION_KEY], numbers="collect_list(number)"
    )


def _section_paths_expr(vocabulary: Vocabulary) -> str:
    """Return SQL for a section's crossings, whose ids and score include the ``enters`` piece but not ``leaves``.

    Crossings are sorted so that, among equal scores, the one with the longer last piece comes first.
    """

    def build_piece_key(boundary: str, start: str, stop: str) -> str:
        return f"({boundary} - {start}) * {vocabulary.longest_piece()} + {stop} - {boundary}"

    is_last = "ends = length(word)"
    crossing = let(
        f"""struct(
            array_append(reverse(_stops), _origin) AS preference,
            if(begins = 0, {_OUTSIDE_SECTION}, {build_piece_key("begins", "_origin", "_stops[0]")}) AS enters,
            if({is_last}, {_OUTSIDE_SECTION}, {build_piece_key("ends", "_end", "_beyond")}) AS leaves,
            {"0D" if vocabulary.by_merges else "winners[_end].score"} AS score,
            {path_ids(vocabulary, "_stops")} AS ids)""",
        _end=f"if({is_last}, ends, {backpointer('_beyond')})",
        _stops=backtrack_stops("_origin", "_end"),
    )
    exits = f"if({is_last}, array(ends), filter(sequence(ends + 1, length(word)), p -> {backpointer('p')} <= ends))"
    remaining_edges = "filter(edges, e -> e.start >= _origin)"
    paths_from_origin = viterbi_forward(
        vocabulary, f"transform({exits}, _beyond -> {crossing})", remaining_edges
    )
    origins = "array_union(array(begins), filter(edges, e -> e.start < begins AND e.stop > begins).start)"
    return f"sort_array(flatten(transform({origins}, _origin -> {paths_from_origin})))"


def _stitch_section_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for sections in iter_groups(batches, "word_key"):
        positions, crossings = (
            sections[column].combine_chunks() for column in ("numbers", "crossings")
        )
        _, entry_keys, exit_keys, scores, ids = crossings.flatten().flatten()
        entry_keys, exit_keys, scores = (
            column.to_numpy() for column in (entry_keys, exit_keys, scores)
        )
        offsets = np.append(0, np.cumsum(crossings.value_lengths())).tolist()

        # Maps each entry piece of the next section to the best score so far and its crossings as a linked list.
        best = {_OUTSIDE_SECTION: (0.0, None)}
        for section in positions.value_parent_indices().to_numpy()[
            np.argsort(positions.flatten())
        ]:
            section_slice = slice(offsets[section], offsets[section + 1])
            next_best = {}
            candidates = zip(
                entry_keys[section_slice].tolist(),
                exit_keys[section_slice].tolist(),
                scores[section_slice].tolist(),
                strict=True,
            )
            for crossing_index, (entry_key, exit_key, score) in enumerate(
                candidates, section_slice.start
            ):
                if entry_key in best and (
                    exit_key not in next_best
                    or best[entry_key][0] + score > next_best[exit_key][0]
                ):
                    next_best[exit_key] = best[entry_key][0] + score, (
                        crossing_index,
                        best[entry_key][1],
                    )
            best = next_best
        reversed_path = []
        node = best[_OUTSIDE_SECTION][1]
        while node:
            crossing_index, node = node
            reversed_path.append(crossing_index)
        token_ids = ids.take(reversed_path[::-1]).flatten()
        ids_column = pa.ListArray.from_arrays([0, len(token_ids)], token_ids)
        yield pa.record_batch(
            {"word_key": sections["word_key"].chunk(0)[:1], "ids": ids_column}
        )
