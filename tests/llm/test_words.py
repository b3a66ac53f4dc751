"""Tests for extracting passages from documents with broadcast and shuffle joins."""

from __future__ import annotations

import re

import pytest

from tallyhouse.llm import words
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.operators.relational import project
from tests.helpers import make_df


@pytest.mark.parametrize(
    ("bound", "join"), [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_spans_are_broadcast_only_up_to_threshold(
    spark, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(words, "_BROADCAST_PLACES", bound)
    rows = [
        (1, "One, two; THREE"),
        (2, "four five six"),
        (3, "not asked for"),
        (4, None),
    ]
    texts = select_keyed_texts(make_df(spark, "doc_id bigint, text string", rows))
    starts = project(texts.filter("doc.id <= 2"), "doc", start="explode(array(0, 1))")
    passages_df = words.with_passages(
        project(starts, "doc", "start", stop="start + 2"), texts
    )

    passages_df.explain()
    _, text_join_strategy, *_ = re.findall(r"\w+Join", capsys.readouterr().out)
    assert text_join_strategy == join
    assert sorted(
        (row.doc.id, row.start, " ".join(row.passage)) for row in passages_df.collect()
    ) == [
        (1, 0, "one two"),
        (1, 1, "two three"),
        (2, 0, "four five"),
        (2, 1, "five six"),
    ]
