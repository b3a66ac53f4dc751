"""Exact substring deduplication across a corpus, using a distributed enhanced suffix array.

The array is sparse and partitioned by content, so no task holds all of it (see ``llm.suffixes`` for terminology):

1. A first pass finds the anchors that occur only once. Their segments contain no repeat and are not shuffled.
2. Identical segments are deduplicated into one suffix, so a passage in a third of all documents costs no more than in two.
3. Each anchor's suffixes are sorted and their interval tree is scanned for maximal repeats. Hashes
   only determine which segments are grouped; equality is checked on the bytes.

Offsets are in UTF-8 bytes. Matches never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_groups, map_rows
from tallyhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    join_findings,
    select_keyed_texts,
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_clean_up,
)
from tallyhouse.llm.spans import span_gaps, let, merged
from tallyhouse.llm.suffixes import find_maximal_repeats, split_into_segments
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small

_POSITION_KEY = ["id", "print", "start"]
_CONTENT_KEY = ["anchor", "lead", "content"]
_REPEAT_KEY = ["first_id", "first_print", "first_start", "length"]


class _RepeatIndex(NamedTuple):
    segments: DataFrame  # position and content of every segment whose anchor recurs
    suffixes: DataFrame  # one row per distinct content, with its first position
    members: DataFrame  # one row per repeat and containing suffix: the suffix's position and the repeat's ``offset`` in it


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, anchor_size: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Occurrences may
    overlap, and all are evaluated against the original input. Adds ``removed``, the maximal removed spans,
    and ``kept_bytes``, the remaining content, which is binary because a removal may split a character.
    ``anchor_size`` only affects how the work is partitioned. Texts that share an id are ordered by hash.
    See ``llm.corpus`` for edge-case rows.
    """
    with_spans = join_findings(
        docs,
        checkpoint_and_clean_up(
            docs.sparkSession,
            lambda: _find_spans_to_remove(
                _build_repeat_index(docs, min_bytes, anchor_size)
            ),
        ),
    )
    fragment_expr = "string(substring(_bytes, _gap.start + 1, _gap.stop - _gap.start))"
    fragments_expr = (
        f"transform({span_gaps('removed', 'length(_bytes)')}, _gap -> {fragment_expr})"
    )
    kept_bytes_expr = let(
        f"binary(array_join({fragments_expr}, ''))", _bytes="binary(coalesce(text, ''))"
    )
    return with_columns(
        with_columns(with_spans, removed="coalesce(removed, array())"),
        kept_bytes=kept_bytes_expr,
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 100, anchor_size: int = 20_000
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of each repeat (``first_doc_id``, ``first_start``, ``length``).

    A repeat lists all its ``n_occurrences`` and extends for as long as exactly those occurrences match. If a
    third text contains only the middle of a passage shared by two, the middle is a repeat with three
    occurrences, and each side, overlapping it, is a repeat with two. Unlike nested repeats, this keeps the
    output linear in the corpus size.
    """
    index = _build_repeat_index(docs, min_bytes, anchor_size)
    repeats_by_content = index.members.join(index.suffixes, _POSITION_KEY).drop(
        *_POSITION_KEY
    )
    fragments = project(
        index.segments.join(repeats_by_content, _CONTENT_KEY),
        *_REPEAT_KEY,
        "id",
        "print",
        shift="start + offset - first_start",
    )
    fragments = checkpoint(fragments.distinct())

    # Fragments from adjacent anchors belong to the same repeat if their occurrences are identical up to a shift.
    occurrence_patterns = checkpoint(
        aggregate(
            fragments,
            _REPEAT_KEY,
            n_occurrences="count(*)",
            pattern="bit_xor(xxhash64(id, print, shift))",
        )
    )
    grouped_spans = aggregate(
        fragments.join(occurrence_patterns, _REPEAT_KEY),
        ["first_id", "first_print", "pattern", "n_occurrences", "id", "print", "shift"],
        spans="collect_list(struct(first_start AS start, first_start + length AS stop))",
    )
    return project(
        grouped_spans.selectExpr("*", f"inline({merged('spans')})"),
        first_doc_id=f"nullif(first_id, {NULL_ID_SENTINEL}L)",
        first_start="start",
        length="stop - start",
        n_occurrences="n_occurrences",
        doc_id=f"nullif(id, {NULL_ID_SENTINEL}L)",
        start="start + shift",
    )


def _find_spans_to_remove(index: _RepeatIndex) -> DataFrame:
    """Return, per ``doc``, the merged spans covered by any occurrence of a repeat other than the first."""
    occurrences = with_columns(
        index.members, start="start + offset", stop="start + offset + length"
    )
    later_occurrences = occurrences.filter(
        "id <> first_id OR print <> first_print OR start <> first_start"
    )
    span_sources = {
        "not_first": later_occurrences,
        "segments": index.segments,
        "suffixes": index.suffixes,
    }
    all_spans = union_all(
        project(df, "id", "print", **{name: "struct(start, stop)"})
        for name, df in span_sources.items()
    )
    spans_by_doc = aggregate(
        all_spans.repartition("id", "print"),
        ["id", "print"],
        **{name: f"collect_set({name})" for name in span_sources},
    )
    # A suffix represents the first segment with its content. Every other such segment is a full duplicate.
    duplicate_spans_expr = "concat(not_first, filter(_all, (span, k) -> NOT (span <=> get(_all, k - 1) OR span <=> get(_all, k + 1))))"
    removed_expr = let(
        merged(duplicate_spans_expr), _all="sort_array(concat(segments, suffixes))"
    )
    return project(spans_by_doc, doc="struct(id, print)", removed=removed_expr)


def _build_repeat_index(docs: DataFrame, length: int, anchor_size: int) -> _RepeatIndex:
    if not 1 <= length <= 1 << 20:
        raise ValueError("min_bytes must lie between 1 and 2 ** 20")
    texts = project(select_keyed_texts(docs), "doc.*", text="binary(text)").filter(
        f"length(text) >= {length}"
    )
    with_bitmaps = texts.join(
        checkpoint(_mark_unique_segments(texts, length)), ["id", "print"], "left"
    )
    recurring_segments = map_rows(
        with_columns(
            with_bitmaps,
            groups="coalesce(groups, array())",
            masks="coalesce(masks, array())",
        ),
        partial(_extract_recurring_segments, length),
        "id long, print long, start int, stop int, anchor long, lead int, content binary",
    )
    segments = checkpoint(recurring_segments)
    suffixes = checkpoint(_deduplicate_segments(segments))
    skewed_anchors, n_skewed = checkpoint_and_count(
        aggregate(suffixes, ["anchor"], n="count(*)").filter(f"n > {anchor_size}")
    )
    if n_skewed:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        windows = _split_skewed_anchors(
            segments.join(skewed_anchors, "anchor", "left_semi"), length
        )
        segments = segments.join(skewed_anchors, "anchor", "left_anti").unionByName(
            windows
        )
        suffixes = suffixes.join(skewed_anchors, "anchor", "left_anti").unionByName(
            checkpoint(_deduplicate_segments(windows))
        )
    members = map_groups(
        suffixes,
        ["anchor"],
        partial(_find_anchor_repeats, length),
        "id long, print long, start int, offset int, first_id long, first_print long, first_start int, length int",
    )
    return _RepeatIndex(segments, suffixes, checkpoint(members))


def _mark_unique_segments(texts: DataFrame, length: int) -> DataFrame:
    """Build a per-document bitmap of the segments whose anchor is unique, as 64-bit ``masks`` indexed by ``groups``."""

    def extract_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            yield row.id, row.print, np.concatenate(
                [block.anchors for block in split_into_segments(row.text, length)]
            )

    anchors_by_doc = map_rows(
        texts, extract_anchors, "id long, print long, anchors array<long>"
    )
    anchors = anchors_by_doc.selectExpr(
        "id", "print", "posexplode(anchors) AS (number, anchor)"
    )
    anchor_counts = aggregate(
        anchors,
        ["anchor"],
        n="count(*)",
        id="min(id)",
        print="min(print)",
        number="min(number)",
    )
    masks = aggregate(
        with_columns(
            anchor_counts.filter("n = 1").repartition("id", "print"),
            group_no="number DIV 64",
        ),
        ["id", "print", "group_no"],
        mask="bit_or(shiftleft(1L, number % 64))",
    )
    bitmaps = aggregate(
        masks, ["id", "print"], bitmap="collect_list(struct(group_no, mask))"
    )
    return project(
        bitmaps, "id", "print", groups="bitmap.group_no", masks="bitmap.mask"
    )


def _extract_recurring_segments(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the segments that are not marked as unique. Consecutive duplicate rows are segmented only once."""
    for row in (
        next(duplicates) for _, duplicates in groupby(rows, attrgetter("id", "print"))
    ):
        bitmap = np.zeros(len(row.text) // 64 + 1, "<i8")
        bitmap[row.groups] = row.masks
        is_unique = np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        for block in split_into_segments(row.text, length):
            is_recurring, is_unique = (
                is_unique[: len(block.anchors)] == 0,
                is_unique[len(block.anchors) :],
            )
            for anchor, start, anchor_offset, stop in zip(
                *(column[is_recurring].tolist() for column in block)
            ):
                yield row.id, row.print, start, stop, anchor, anchor_offset, row.text[
                    start:stop
                ]


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    position_expr = "struct(id, print, start, stop)"
    grouped = aggregate(
        segments,
        _CONTENT_KEY,
        first=f"min({position_expr})",
        repeated=f"min({position_expr}) < max({position_expr})",
    )
    return grouped.select(*_CONTENT_KEY, "first.*", "repeated")


def _split_skewed_anchors(segments: DataFrame, length: int) -> DataFrame:
    """Split anchors that have too many distinct contexts: each sliding window becomes a segment and its own anchor."""
    window_expr = f"substring(content, skip + 1, {length})"
    return project(
        with_columns(segments, skip=f"explode(sequence(0, stop - start - {length}))"),
        "id",
        "print",
        stop=f"start + skip + {length}",
        start="start + skip",
        anchor=f"xxhash64({window_expr})",
        lead="0",
        content=window_expr,
    )


def _find_anchor_repeats(length: int, rows: list[tuple]) -> Iterator[tuple]:
    rows.sort(key=lambda row: row.content[row.lead :])
    suffixes = [row.content[row.lead :] for row in rows]
    reversed_prefixes = [row.content[: row.lead][::-1] for row in rows]
    for repeat in find_maximal_repeats(
        suffixes, reversed_prefixes, [row.repeated for row in rows], length
    ):
        member_rows = [rows[index] for index in repeat.members]
        first_occurrence = min(
            (row.id, row.print, row.start + row.lead - repeat.left)
            for row in member_rows
        )
        for row in member_rows:
            yield row.id, row.print, row.start, row.lead - repeat.left, *first_occurrence, repeat.left + repeat.right
