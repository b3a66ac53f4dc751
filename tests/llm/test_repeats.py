"""Test exact substring deduplication against a brute-force lookup of all sliding windows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeats import remove_repeats, find_repeat_groups
from tallyhouse.llm.suffixes import iter_lcp_intervals
from tests.helpers import values
from tests.llm.corpora import make_documents, collect_sorted, generate_text, stored


def brute_force_repeats(texts, length):
    seen = set()
    for text in ((text or "").encode() for text in texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if text[pos : pos + length] in seen:
                mask[pos : pos + length] = b"\1" * length
            seen.add(text[pos : pos + length])
        yield [run.span() for run in re.finditer(b"\1+", mask)], bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def generate_overlapping_texts(length):
    """Generate texts with substrings repeated within and across them, over a small alphabet with two-byte letters."""
    rng = random.Random(length)
    texts = ["ab" * 2 * length, "a" * 3 * length, None, ""]
    for _ in range(60):
        text = ""
        for _ in range(rng.randrange(8)):
            source = rng.choice([*texts, text]) or ""
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(3 * length)] + "".join(
                rng.choices("abéè", k=rng.randrange(9))
            )
        texts.append(text)
    return texts + texts[-5:]


def test_lcp_intervals_for_small_input():
    assert list(iter_lcp_intervals([b"aab", b"aac", b"ab", b"abc"])) == [
        (0, 1, 3, 2),
        (1, 2, 3, 2),
        (0, 2, 2, 1),
        (3, 4, 3, 2),
        (2, 4, 2, 1),
        (0, 4, 1, -1),
    ]


@pytest.mark.parametrize(
    ("length", "anchor_size"), [(7, 20_000), (20, 3), (100, 20_000)]
)
def test_removal_matches_brute_force(spark, tiny_tasks, length, anchor_size):
    texts = [
        *generate_overlapping_texts(length),
        generate_text(1, 9000) + generate_text(1, 8000)[777:],
    ]
    rows = collect_sorted(
        remove_repeats(make_documents(spark, texts), length, anchor_size)
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        brute_force_repeats(texts, length)
    )


@pytest.mark.parametrize("anchor_size", [3, 20_000])
def test_groups_list_all_occurrences_and_cover_all_repeats(spark, anchor_size):
    texts = generate_overlapping_texts(20)
    encoded_texts = [(text or "").encode() for text in texts]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_documents(spark, texts), 20, anchor_size
    ).collect():
        groups[row.first_doc_id, row.first_start, row.length, row.n_occurrences].add(
            (row.doc_id, row.start)
        )
    covered = set()
    for (first_doc_id, first_start, length, count), occurrences in groups.items():
        pattern = re.compile(
            b"(?=%s)"
            % re.escape(encoded_texts[first_doc_id][first_start : first_start + length])
        )
        assert occurrences == {
            (doc_id, match.start())
            for doc_id, text in enumerate(encoded_texts)
            for match in pattern.finditer(text)
        }
        assert (
            min(occurrences) == (first_doc_id, first_start)
            and len(occurrences) == count > 1
        )
        covered |= {
            (doc_id, pos + offset)
            for doc_id, pos in occurrences
            for offset in range(length - 19)
        }
    windows = {
        (doc_id, pos): text[pos : pos + 20]
        for doc_id, text in enumerate(encoded_texts)
        for pos in range(len(text) - 19)
    }
    counts = Counter(windows.values())
    assert covered == {
        location for location, window in windows.items() if counts[window] > 1
    }


def test_long_passage_is_one_maximal_repeat(spark):
    passage = generate_text(2, 300)
    groups = find_repeat_groups(
        make_documents(spark, [f"1{passage}1", f"22{passage}2", passage])
    )
    assert values(groups, "doc_id", "start", "length") == [
        (0, 1, len(passage)),
        (1, 2, len(passage)),
        (2, 0, len(passage)),
    ]


def test_report_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            stored(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (removed_spans, kept_bytes) in zip(
            texts, brute_force_repeats(texts, 100)
        )
    ]
    assert [
        row[1:] for row in collect_sorted(repeated_passages(spark, sample_dir))
    ] == expected
