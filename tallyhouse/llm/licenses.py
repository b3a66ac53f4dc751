"""Detect license names and notices by diagonal voting, as in sequence search (Lipman and Pearson, 1985).

Every word n-gram that a document shares with a template votes for a diagonal: its position in the
document minus its position in the template. An exact copy puts all its votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import join_findings, select_keyed_texts, checkpoint
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.words import (
    hash_ngrams,
    build_ngrams,
    scan_for_ngrams,
    with_passages,
    tokenize,
)
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches sorted by position.

    Each match has 0-based word offsets ``start`` and ``stop``, the ``template`` index, its ``label`` and a
    ``score``: the Dice similarity between the word bigrams of the passage and the template. Exact templates
    must match word for word. Others must reach ``min_score`` and tolerate gaps of ``max_drift`` words; if several
    of those overlap, the one with the highest score times shared bigrams is kept, with ties going to the first listed.
    See ``llm.corpus`` for how edge-case rows are handled.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    texts = select_keyed_texts(docs)
    template_table = broadcast_if_small(
        checkpoint(
            _build_template_table(docs.sparkSession, templates, gram_words, max_drift)
        )
    )
    ngrams = template_table.selectExpr(
        "template",
        "width",
        "drift",
        "n_grams",
        f"posexplode({hash_ngrams('words', 'width')}) AS (lead, gram)",
    )
    widths = [row.width for row in template_table.select("width").distinct().collect()]
    scan = scan_for_ngrams(texts, ngrams, widths or [gram_words])

    # An edit breaks more n-grams than bigrams, so the vote threshold is lower than the verification threshold.
    candidates = _merge_adjacent_diagonals(
        _group_hits_by_diagonal(scan.hits.join(ngrams, "gram"))
    )
    candidates = candidates.filter(f"votes >= {min_score / 2} * n_grams").select(
        "doc", "template", "start", "stop"
    )
    verified = _verify_candidates(
        with_passages(candidates, texts).join(template_table, "template"), min_score
    )
    match_struct = "struct(start, stop, template, label, score)"
    findings = aggregate(
        union_all([scan.lengths, _resolve_overlapping_matches(verified)]),
        ["doc"],
        n_words="max(n_words)",
        licenses=f"sort_array(collect_set({match_struct}) FILTER (WHERE template IS NOT NULL))",
    )
    return join_findings(docs, checkpoint(findings))


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    gram_words: int,
    max_drift: int,
) -> DataFrame:
    """Tokenize the templates. ``drift`` is capped well below template length so consecutive copies are not merged."""
    template_array = F.array(
        *(
            F.struct(*map(F.lit, (index, *template)))
            for index, template in enumerate(templates)
        )
    )
    rows = (
        spark.range(1, numPartitions=1)
        .select(F.inline(template_array))
        .toDF("template", *LicenseTemplate._fields)
    )
    tokenized = project(
        rows, "template", "label", "exact", words=tokenize("text")
    ).filter("size(words) > 0")
    return with_columns(
        tokenized,
        width=f"least(size(words), {gram_words})",
        n_grams=f"greatest(size(words) - {gram_words} + 1, 1)",
        drift=f"if(exact, 0, least({max_drift}, size(words) DIV 4))",
    )


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    return aggregate(
        with_columns(hits, diagonal="position - lead"),
        ["doc", "template", "drift", "n_grams", "diagonal"],
        leads="collect_set(lead)",
        start="min(position)",
        stop="max(position + width)",
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals within ``drift`` of each other into bands. Each template n-gram votes once per band."""
    window_spec = "OVER (PARTITION BY doc, template ORDER BY diagonal)"
    flagged = with_columns(
        diagonals,
        opens=f"int(coalesce(diagonal - lag(diagonal) {window_spec} > drift, true))",
    )
    return aggregate(
        with_columns(flagged, band=f"sum(opens) {window_spec}"),
        ["doc", "template", "n_grams", "band"],
        votes="size(array_distinct(flatten(collect_set(leads))))",
        start="min(start)",
        stop="max(stop)",
    )


def _verify_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    """Score candidates on their actual words to drop false positives from hash collisions or scattered votes."""
    with_bigrams = with_columns(
        candidates,
        found=build_ngrams("passage", "2"),
        expected=build_ngrams("words", "2"),
    )
    with_counts = with_columns(
        with_bigrams,
        shared="size(array_intersect(found, expected))",
        total="size(array_distinct(found)) + size(array_distinct(expected))",
    )
    scored = with_columns(
        with_counts,
        score="CASE WHEN passage = words THEN 1D WHEN NOT exact THEN try_divide(2 * shared, total) END",
    )
    verified = scored.filter(f"score >= {min_score}")
    return project(
        verified,
        "doc",
        "start",
        "stop",
        "template",
        "label",
        "exact",
        "score",
        weight="score * shared",
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best of each group of overlapping notices, since related notices share most of their text."""
    window_spec = "PARTITION BY doc ORDER BY start, stop, template"
    prev_max_stop = f"max(if(exact, NULL, stop)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(
        matches,
        opens=f"int(NOT exact AND coalesce((start + stop) / 2 >= {prev_max_stop}, true))",
    )
    grouped = with_columns(flagged, contest=f"sum(opens) OVER ({window_spec})")
    ranked = with_columns(
        grouped,
        place="row_number() OVER (PARTITION BY doc, contest, exact ORDER BY weight DESC, template)",
    )
    return ranked.filter("exact OR place = 1")
