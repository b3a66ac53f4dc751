"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Benchmark items are split into sliding windows, each represented as a set of shingles with their offsets.
A passage containing ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them. Only that many are joined on, choosing the rarest in the corpus, so phrases
common to both the corpus and the benchmark generate no candidates. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import join_findings, select_keyed_texts, checkpoint
from tallyhouse.llm.spans import total_span_length, merged
from tallyhouse.llm.words import (
    hash_ngrams,
    build_ngrams,
    scan_for_ngrams,
    with_passages,
    tokenize,
)
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item's ``text``. A shorter item forms a single window,
    and an item without words has none. A passage of the same length matches if at least a ``containment``
    fraction of the window's shingles appear at the same offsets, so the default is a word-for-word match.

    Adds ``n_words``, ``hit_spans`` (maximal runs of matched words, zero-indexed), ``n_hit``, the sorted
    ``item_ids`` and ``contaminated``. Duplicate items count once. An item with a null ``item_id`` still matches
    but is omitted from ``item_ids``. An empty benchmark flags nothing.
    See ``llm.corpus`` for null and duplicate handling.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must lie in (0, 1], and windows and shingles need at least one word"
        )
    texts = select_keyed_texts(docs)
    windows = checkpoint(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    shingles = windows.drop("item_id").distinct()
    shingles = shingles.selectExpr(
        "*", f"posexplode({hash_ngrams('words', 'width')}) AS (lead, gram)"
    )
    widths = [row.width for row in windows.select("width").distinct().collect()]

    scan = scan_for_ngrams(texts, shingles, widths or [shingle_words])
    candidates = _find_candidate_occurrences(
        scan.hits, checkpoint(_select_prefix_shingles(shingles, scan.hits))
    )
    match_flags = f"zip_with({build_ngrams('words', 'width')}, {build_ngrams('passage', 'width')}, (a, b) -> a = b)"
    verified = with_passages(candidates, texts).filter(
        f"size(array_remove({match_flags}, false)) >= needed"
    )
    return join_findings(
        docs,
        checkpoint(
            _summarize_contamination(
                scan.lengths, checkpoint(verified.drop("passage")), windows
            )
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, unchanged. Documents without words are kept."""
    packed = project(docs, "doc_id", "text", original="struct(*)")
    return (
        find_contamination(packed, benchmark, **options)
        .filter("NOT contaminated")
        .select("original.*")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Split items into windows, each with its ``words``, shingle ``width`` and minimum shingle overlap ``needed``."""
    items = project(benchmark, "item_id", words=tokenize("text")).filter(
        "size(words) > 0"
    )
    windows = project(
        items,
        "item_id",
        words=f"explode({build_ngrams('words', f'least(size(words), {window_words})')})",
    )
    windows = with_columns(
        windows.distinct(), width=f"least(size(words), {shingle_words})"
    )
    return with_columns(
        windows, needed=f"int(ceil({containment:.9f}BD * (size(words) - width + 1)))"
    )


def _select_prefix_shingles(shingles: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's prefix: just enough of its rarest shingles that every match must contain one."""
    frequencies = aggregate(hits, ["gram"], frequency="count(*)")
    ranked = with_columns(
        shingles.join(frequencies, "gram", "left"),
        rarity="row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, gram, lead)",
    )
    return ranked.filter(
        "rarity <= size(words) - width + 2 - needed AND frequency > 0"
    ).drop("rarity", "frequency")


def _find_candidate_occurrences(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Align windows to their prefix hits and return the candidate spans that fit within the document."""
    prefix_hits = hits.join(broadcast_if_small(prefixes), "gram").filter(
        "n_words >= size(words)"
    )
    aligned = with_columns(
        prefix_hits, start="position - lead", stop="position - lead + size(words)"
    )
    in_bounds = aligned.filter("start >= 0 AND stop <= n_words")
    return in_bounds.select(
        "doc", "start", "stop", "words", "width", "needed"
    ).distinct()


def _summarize_contamination(
    lengths: DataFrame, occurrences: DataFrame, windows: DataFrame
) -> DataFrame:
    items = (
        occurrences.select("doc", "words")
        .distinct()
        .join(broadcast_if_small(windows), "words")
    )
    combined = union_all(
        [
            lengths,
            occurrences.select("doc", "start", "stop"),
            items.select("doc", "item_id"),
        ]
    )
    per_doc = aggregate(
        combined,
        ["doc"],
        n_words="max(n_words)",
        hit_spans="collect_set(struct(start, stop)) FILTER (WHERE start IS NOT NULL)",
        item_ids="sort_array(collect_set(item_id))",
    )
    summary = with_columns(per_doc, hit_spans=merged("hit_spans"))
    return with_columns(
        summary,
        n_hit=total_span_length("hit_spans"),
        contaminated="size(hit_spans) > 0",
    )
