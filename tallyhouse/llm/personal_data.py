"""PII detection in a corpus: matches of strict rules, plus values that appear in the same contexts.

The rule matches seed a Snowball-style bootstrap (Agichtein and Gravano, 2000). The words around
every identifier-like string form context patterns, such as ``call me on _``. Patterns and values
form a bipartite graph, and confidence propagates between them: a pattern is trusted if its values
are accepted, and a value is accepted if it occurs in a trusted pattern. For example, a phone number
without a country code is detected because it appears in the same contexts as known phone numbers.
No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import (
    join_findings,
    select_keyed_texts,
    checkpoint,
    checkpoint_and_count,
)
from tallyhouse.llm.spans import let, mask_spans, matches, replace_spans
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small


class PiiKind(NamedTuple):
    """A kind of personal data. Conditions are SQL; patterns take time linear in the text."""

    name: str
    pattern: str  # regex that finds the seeds
    valid: str  # must hold for a seed's ``value``
    resembles: str  # must hold for a non-seed ``value`` to be classified as this kind
    only_if: str = (
        "true"  # prefilter; must hold for every ``text`` that contains a seed
    )


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_IS_NUMBER = r"value RLIKE r'^[0-9+ ()./-]++$'"
_LUHN_TERM = "if(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
_LUHN_SUM = f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> {_LUHN_TERM}), 0L, (a, b) -> a + b)"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid="true",
        resembles=r"value RLIKE r'@|[ (\[]at[ )\]]'",
        only_if="contains(text, '@')",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
        resembles=r"value RLIKE r'^[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}$'",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=f"if(length({_DIGITS}) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
        resembles=f"{_IS_NUMBER} AND length({_DIGITS}) BETWEEN 13 AND 19",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=f"length({_DIGITS}) BETWEEN 8 AND 15",
        resembles=f"{_IS_NUMBER} AND length({_DIGITS}) BETWEEN 7 AND 15",
        only_if="contains(text, '+')",
    ),
)

# Candidate identifiers: obfuscated email addresses, digit groups, and codes that contain a digit.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.%+-])(?:"
    r"[\w.%+-]++(?:@| ?[(\[]at[)\]] ?)[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]++)*+"
    r"|[\w.%+-]++ at [\w-]++(?: dot [\w-]++)++"
    r"|(?![0-9]++[:A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){5,}+"
    r"|(?=[A-Za-z:_-]{0,40}+[0-9])\w(?:[:-]{0,2}+\w){5,}+)"
)
_MAY_CONTAIN_IDENTIFIER = r"text RLIKE '[0-9@(\\[]' OR contains(text, ' dot ')"

_CONTEXT_CHARACTERS = 60

# An unclassified value may be a true positive, so it penalizes a pattern less than a format mismatch does.
_UNKNOWN_WEIGHT = 0.2


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = PII_KINDS,
    min_confidence: float = 0.7,
    min_support: float = 3,
    max_steps: int = 3,
) -> DataFrame:
    """Add ``personal_data``: spans with code point offsets, ordered by position in ``kinds`` and then by ``start``.

    Each span has a ``kind``, an ``is_seed`` flag and a ``confidence``, which is 1 for seeds. A pattern
    is trusted for a kind once ``min_support`` distinct values support it and it reaches ``min_confidence``.
    Duplicate values count once. A non-seed value is reported only where it occurs in a trusted pattern,
    and only if at least half of its distinct contexts are trusted, so a date mistaken for a phone number
    once is not flagged elsewhere. ``max_steps`` caps the bootstrap iterations to limit drift from the
    seeds; 0 returns only the seeds. Ties between kinds go to the one listed last.
    See ``llm.corpus`` for edge-case rows.
    """
    mentions = checkpoint(_extract_mentions(select_keyed_texts(docs), kinds))
    mention_patterns = _extract_context_patterns(mentions, kinds)
    graph = checkpoint(
        mention_patterns.filter("pattern IS NOT NULL")
        .select("pattern", "value", "seed_kind", "fits")
        .distinct()
    )
    trusted_patterns = _bootstrap_patterns(
        graph, len(kinds), min_confidence, min_support, max_steps
    )
    detections = union_all(
        [
            with_columns(
                mentions.filter("seed_kind IS NOT NULL"),
                kind_no="seed_kind",
                confidence="1D",
            ),
            _discover_mentions(mention_patterns, trusted_patterns),
        ]
    )
    kind_names = ", ".join(f"'{kind.name}'" for kind in kinds)
    span_expr = "struct(start, stop, kind, is_seed, confidence)"
    spans = aggregate(
        with_columns(
            detections,
            kind=f"array({kind_names})[kind_no]",
            is_seed="seed_kind IS NOT NULL",
        ),
        ["doc"],
        personal_data=f"sort_array(collect_set(struct(kind_no, {span_expr} AS span))).span",
    )
    return with_columns(
        join_findings(docs, checkpoint(spans)),
        personal_data="coalesce(personal_data, array())",
    )


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Run ``find_personal_data`` and replace each run of spans in ``text`` with ``[PERSONAL]``. Null text stays null."""
    return with_columns(
        find_personal_data(docs, **options),
        text=replace_spans("text", "personal_data", "'[PERSONAL]'"),
    )


def _extract_mentions(texts: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Extract the seeds, with their ``seed_kind``, and the candidate identifiers in the rest of the text."""

    def tag_with_kind(spans: str, kind_index: str) -> str:
        return f"transform({spans}, m -> struct(m.start, m.stop, m.value, m.before, m.after, {kind_index} AS seed_kind))"

    def build_seed_expr(kind: PiiKind) -> str:
        regex_matches = matches("text", kind.pattern, kind.only_if, _CONTEXT_CHARACTERS)
        return f"filter({regex_matches}, m -> {let(kind.valid, value='m.value')})"

    seeds_expr = f"concat({', '.join(tag_with_kind(build_seed_expr(kind), str(index)) for index, kind in enumerate(kinds))})"
    candidates_expr = tag_with_kind(
        matches(
            "_rest", _IDENTIFIER_PATTERN, _MAY_CONTAIN_IDENTIFIER, _CONTEXT_CHARACTERS
        ),
        "int(NULL)",
    )
    mentions_expr = let(
        f"concat(_seeds, {candidates_expr})",
        _seeds=seeds_expr,
        _rest=mask_spans("text", "_seeds"),
    )
    return texts.selectExpr("doc", f"inline({mentions_expr})")


def _extract_context_patterns(
    mentions: DataFrame, kinds: Sequence[PiiKind]
) -> DataFrame:
    """Return one row per mention and ``pattern`` in its ``context``; ``fits`` flags the kinds its value resembles.

    A single word is too weak a signal, so patterns have two or three. A colon and the start of a line count as words.
    """
    tokenized = with_columns(
        with_columns(
            mentions, before=r"if(start = length(before), '\n', '') || before"
        ),
        fits=f"array({', '.join(f'seed_kind IS NULL AND {kind.resembles}' for kind in kinds)})",
        back=r"reverse(regexp_extract_all(lower(before), r'\p{L}+|[:\n]', 0))",
        ahead=r"regexp_extract_all(lower(after), r'\p{L}+', 0)",
    )
    patterns_expr = """array_compact(array(
        get(back, 1) || ' ' || get(back, 0) || ' _',
        get(back, 2) || ' ' || get(back, 1) || ' ' || get(back, 0) || ' _',
        get(back, 0) || ' _ ' || get(ahead, 0),
        '_ ' || get(ahead, 0) || ' ' || get(ahead, 1)))"""
    mention_columns = ["doc", "start", "stop", "value", "seed_kind", "fits"]
    return project(
        tokenized,
        *mention_columns,
        context=f"xxhash64({patterns_expr})",
        pattern=f"explode_outer({patterns_expr})",
    )


def _bootstrap_patterns(
    graph: DataFrame,
    n_kinds: int,
    min_confidence: float,
    min_support: float,
    max_steps: int,
) -> DataFrame:
    """Alternately score patterns and values, and return each trusted ``pattern`` with its ``kind_no`` and ``confidence``."""
    trusted_patterns, accepted_values = (
        project(graph.limit(0), key_column, kind_no="0", confidence="0D")
        for key_column in ("pattern", "value")
    )
    n_accepted = 0
    for _ in range(max_steps):
        pattern_scores = _score_patterns(graph, accepted_values, n_kinds)
        trusted_patterns = checkpoint(
            pattern_scores.filter(
                f"support >= {min_support} AND confidence >= {min_confidence}"
            )
        )
        n_previous, (accepted_values, n_accepted) = n_accepted, checkpoint_and_count(
            _score_by_best_pattern(graph, trusted_patterns, "value")
        )
        if n_accepted == n_previous:
            break
    return trusted_patterns


def _discover_mentions(
    mention_patterns: DataFrame, trusted_patterns: DataFrame
) -> DataFrame:
    candidates = checkpoint(
        _score_by_best_pattern(
            mention_patterns,
            trusted_patterns,
            "doc",
            "start",
            "stop",
            "value",
            "context",
        )
    )
    all_contexts = mention_patterns.select("value", "context").join(
        broadcast_if_small(candidates.select("value").distinct()), "value"
    )
    flagged_contexts = union_all(
        [all_contexts, project(candidates, "value", "context", is_trusted="true")]
    )
    distinct_contexts = aggregate(
        flagged_contexts, ["value", "context"], is_trusted="count(is_trusted) > 0"
    )
    confirmed_values = aggregate(
        distinct_contexts, ["value"], share="avg(int(is_trusted))"
    ).filter("share >= 0.5")
    return candidates.join(confirmed_values, "value", "left_semi")


def _score_by_best_pattern(
    mention_patterns: DataFrame, trusted_patterns: DataFrame, *group_keys: str
) -> DataFrame:
    """Score each group by its best trusted pattern, since a mention's patterns overlap and are not independent evidence."""
    matched = mention_patterns.join(
        broadcast_if_small(trusted_patterns), "pattern"
    ).filter("fits[kind_no]")
    return aggregate(
        matched, group_keys, best="max(struct(confidence, kind_no))"
    ).select(*group_keys, "best.*")


def _score_patterns(
    graph: DataFrame, accepted_values: DataFrame, n_kinds: int
) -> DataFrame:
    """Compute each pattern's ``confidence``: its precision per kind, smoothed by one negative pseudocount for low support."""
    edges = project(
        graph.join(broadcast_if_small(accepted_values), "value", "left"),
        "pattern",
        "fits",
        taken_for="coalesce(seed_kind, kind_no)",
        belief="if(seed_kind IS NULL, confidence, 1D)",
    )
    votes = project(edges, "*", kind_no=f"explode(sequence(0, {n_kinds - 1}))")
    totals = aggregate(
        with_columns(votes, belief="if(taken_for = kind_no, belief, 0D)"),
        ["pattern", "kind_no"],
        support="round(sum(belief), 9)",
        against=f"sum((1 - belief) * if(fits[kind_no], {_UNKNOWN_WEIGHT}D, 1D))",
    )
    return project(
        totals,
        "pattern",
        "kind_no",
        "support",
        confidence="round(support / (support + against + 1), 9)",
    )
