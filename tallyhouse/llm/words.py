"""Tokenization, n-gram hashing and corpus-wide n-gram search, all implemented in plain SQL."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import checkpoint, checkpoint_and_count
from tallyhouse.llm.spans import let
from tallyhouse.operators.relational import aggregate, project
from tallyhouse.operators.sieve import BloomFilter

# Matches ASCII digits, ASCII lower-case letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Broadcast up to this many 8-byte hashes; larger sets use a shuffle join.
_MAX_BROADCAST_NGRAMS = 4_000_000
# Broadcast threshold for spans, about 100 bytes each. They compress too well to estimate this from file size.
_BROADCAST_PLACES = 1_000_000


class NgramScanResult(NamedTuple):
    lengths: DataFrame  # doc, n_words: one row per document
    hits: DataFrame  # doc, n_words, position, gram: emitted per input row, so duplicate rows give duplicate hits


def lower_ascii(text: str) -> str:
    """Lower-case only A to Z, which keeps results independent of locale and Unicode version."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def tokenize(text: str) -> str:
    """Return SQL that splits text into lower-cased words without punctuation. Null gives an empty array."""
    return f"coalesce(regexp_extract_all({lower_ascii(text)}, r'{_WORD_PATTERN}', 0), array())"


def build_ngrams(words: str, width: str) -> str:
    """Return SQL for all n-grams of ``width`` words. Shorter inputs give an empty array."""
    starts = f"slice({words}, 1, greatest(size({words}) - {width} + 1, 0))"
    return f"transform({starts}, (_word, _at) -> slice({words}, _at + 1, {width}))"


def hash_ngrams(words: str, width: str) -> str:
    """Return SQL that hashes each n-gram of ``width`` words, consistently with ``scan_for_ngrams``."""
    return f"transform({build_ngrams(words, width)}, _run -> xxhash64({width}, _run))"


def scan_for_ngrams(
    texts: DataFrame, targets: DataFrame, widths: Collection[int]
) -> NgramScanResult:
    """Hash the corpus's n-grams of each width, and keep those that match a ``gram`` in ``targets``."""
    targets, target_count = checkpoint_and_count(
        project(targets, "gram", is_wanted="true").distinct()
    )
    shifted_slices = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in range(max(widths))
    )
    positions = project(texts, "doc", words=tokenize("text")).selectExpr(
        "doc",
        "bigint(size(words)) AS n_words",
        f"posexplode_outer(arrays_zip({shifted_slices})) AS (position, run)",
    )
    hashes = [
        f"xxhash64({width}, {', '.join(f'run.`{offset}`' for offset in range(width))})"
        for width in widths
    ]
    ngrams = project(
        positions,
        "doc",
        "n_words",
        "position",
        gram=f"explode(array({', '.join(hashes)}))",
    )

    # Always keep each document's first position, so the same pass also yields document lengths.
    is_first = "coalesce(position, 0) = 0"
    joined = ngrams.join(
        targets.hint("broadcast") if target_count <= _MAX_BROADCAST_NGRAMS else targets,
        "gram",
        "left",
    )
    filtered = checkpoint(joined.filter(f"is_wanted OR {is_first}"))
    return NgramScanResult(
        filtered.filter(is_first).select("doc", "n_words").distinct(),
        filtered.filter("is_wanted").drop("is_wanted"),
    )


def with_passages(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``passage``, the words of ``doc`` from ``start`` to ``stop``. Only referenced documents are re-tokenized."""
    places, span_count = checkpoint_and_count(places)
    spans_by_doc = checkpoint(
        aggregate(places, ["doc"], spans="collect_set(struct(start, stop))")
    )
    slice_expr = "transform(spans, s -> struct(s.start, s.stop, slice(_words, s.start + 1, s.stop - s.start)))"
    if span_count <= _BROADCAST_PLACES:
        matched_docs = texts.join(spans_by_doc.hint("broadcast"), "doc")
    else:
        matched_docs = BloomFilter(spans_by_doc.select("doc"))(texts).join(
            spans_by_doc.hint("merge"), "doc"
        )
    passages = matched_docs.selectExpr(
        "doc",
        f"inline({let(slice_expr, _words=tokenize('text'))}) AS (start, stop, passage)",
    )
    return places.join(passages.distinct(), ["doc", "start", "stop"])
