"""Detect and redact credentials in a corpus, including those whose parts look harmless in isolation.

A credential consists of an identifier, a secret and an endpoint. Strong matches are recognizable by
format alone. Weak matches, such as a username, short password or host, are reported only if an interval
join finds a complementary match nearby in the same scope (a paragraph or a config file section).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import join_findings, select_keyed_texts, checkpoint
from tallyhouse.llm.spans import let, mask_spans, matches, replace_spans, prefix_scan
from tallyhouse.operators.relational import aggregate, with_columns, project


class CredentialRule(NamedTuple):
    """Detection rule for one kind of credential part. Conditions are SQL; patterns must run in linear time."""

    kind: str
    role: str
    pattern: str
    needs: tuple[
        str, ...
    ] = ()  # at least one of these roles must be nearby; empty for strong rules
    valid: str = "true"  # validation condition on the matched ``value``
    only_if: str = (
        "true"  # prefilter; must be true for every ``text`` that contains a match
    )


_ASSIGNMENT_PATTERN = r"[\x22\x27]? *+[:=] *+[\x22\x27]?"
_HAS_ASSIGNMENT = "contains(text, '=') OR contains(text, ':')"

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        valid=f"length(regexp_extract(value, r'{_ASSIGNMENT_PATTERN}(.*)', 1)) >= 6",
        only_if=_HAS_ASSIGNMENT,
    ),
    CredentialRule(
        "access", "identifier", "AKIA[A-Z0-9]{16,}", only_if="contains(text, 'AKIA')"
    ),
    CredentialRule("hex", "secret", "[0-9a-f]{24,}"),
    CredentialRule(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:account|client|app|key)[_-]?(?:s?id|name)){_ASSIGNMENT_PATTERN}[\w.@+-]+"
        r"|(?<=://)[\w.%+-]++(?=:[^\s/@]++@)",
        needs=("secret",),
        only_if=_HAS_ASSIGNMENT,
    ),
    CredentialRule(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?|pin|auth|secret|(?:secret|access|account)?_?key){_ASSIGNMENT_PATTERN}"
        r"[!#-&(-+\x2D-:<-~]{3,}"
        r"|(?<=:)(?<=://[\w.%+-]{1,64}:)[^\s/@]++(?=@)",
        needs=("identifier", "endpoint"),
        only_if=_HAS_ASSIGNMENT,
    ),
    CredentialRule(
        "random",
        "secret",
        r"(?<![^\s\x22\x27,:;(])[A-Za-z0-9+][\w+/-]{19,}+={0,2}",
        needs=("identifier", "endpoint"),
        valid="value RLIKE '[0-9]' AND value RLIKE '[a-z]' AND value RLIKE '[A-Z]'"
        " AND size(array_distinct(split(value, ''))) >= 14",
        only_if="text RLIKE '[0-9]'",
    ),
    CredentialRule(
        "endpoint",
        "endpoint",
        r"(?i)(?<=://|@)[a-z0-9-]++(?:\.[a-z0-9-]++)*+(?::[0-9]++(?!@)|(?=/))"
        r"|(?<=://)[a-z0-9-]++(?:\.[a-z0-9-]++)++"
        rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9.-]++(?!://)(?::[0-9]+)?",
        needs=("secret",),
        only_if=_HAS_ASSIGNMENT,
    ),
)

# A scope ends at a blank line, a [section] header or a --- separator.
_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*+\n|\[[\w .-]++\]|---)"


def find_credentials(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = 200,
) -> DataFrame:
    """Add a ``credentials`` column of spans (code point offsets), sorted by ``start`` and then by rule order.

    Each span has a ``kind``, a ``role``, an ``is_weak`` flag and ``linked_to``, which lists the other roles
    matched in the same scope and at most ``reach`` characters away. Weak rules are applied only outside
    strong matches, and their matches are reported only if linked to a role in the rule's ``needs``.
    See ``llm.corpus`` for null and duplicate handling.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    linked = _link_nearby_matches(
        checkpoint(_find_rule_matches(select_keyed_texts(docs), rules)), reach
    )
    reported = with_columns(linked, is_weak="size(needs) > 0").filter(
        "NOT is_weak OR arrays_overlap(needs, linked_to)"
    )
    span = "struct(start, stop, kind, role, is_weak, linked_to)"
    spans = aggregate(
        reported,
        ["doc"],
        credentials=f"sort_array(collect_list(struct(start, rule, {span} span))).span",
    )
    return with_columns(
        join_findings(docs, checkpoint(spans)),
        credentials="coalesce(credentials, array())",
    )


def redact_credentials(docs: DataFrame, **options) -> DataFrame:
    """Replace each run of credential spans in ``text`` with ``[SECRET]``, preserving all rows, columns and nulls."""
    annotated = find_credentials(
        project(docs, "doc_id", "text", original="struct(*)"), **options
    )
    redacted = with_columns(
        annotated, text=replace_spans("original.text", "credentials", "'[SECRET]'")
    )
    return redacted.select(
        redacted.original.withField("text", redacted.text).alias("row")
    ).select("row.*")


def _find_rule_matches(texts: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return one row per rule match, with the index of its ``scope``."""

    def tag_with_rule(spans: str, rule_index: int) -> str:
        return f"transform({spans}, m -> struct(m.start, m.stop, {rule_index} AS rule))"

    def build_match_expr(text: str, weak: bool) -> str:
        rule_exprs = [
            tag_with_rule(
                f"filter({matches(text, rule.pattern, rule.only_if)}, m -> {let(rule.valid, value='m.value')})",
                i,
            )
            for i, rule in enumerate(rules)
            if bool(rule.needs) == weak
        ]
        return f"concat({', '.join(['CAST(array() AS ARRAY<STRUCT<start INT, stop INT, rule INT>>)', *rule_exprs])})"

    scoped_matches_expr = let(
        "transform(_marks, (m, k) -> struct(m.start, m.stop, m.rule, _scopes[k] AS scope))",
        _strong=build_match_expr("text", weak=False),
        _rest=mask_spans("text", "_strong"),
        _parts=f"concat(_strong, {build_match_expr('_rest', weak=True)})",
        _marks=f"sort_array(concat(_parts, {tag_with_rule(matches('text', _SCOPE_BREAK_PATTERN, 'size(_parts) > 1'), -1)}))",
        _scopes=prefix_scan("transform(_marks, m -> int(m.rule < 0))", "try_add"),
    )
    rule_structs = ", ".join(
        f"struct('{rule.kind}' AS kind, '{rule.role}' AS role, array({', '.join(map(repr, rule.needs))}) AS needs)"
        for rule in rules
    )
    rule_matches = texts.selectExpr("doc", f"inline({scoped_matches_expr})").filter(
        "rule >= 0"
    )
    return with_columns(rule_matches, traits=f"array({rule_structs})[rule]").select(
        *rule_matches.columns, "traits.*"
    )


def _link_nearby_matches(rule_matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to``, the other roles near each match, using a binned interval join to avoid pairwise comparison.

    Texts are split into bins of ``reach`` characters, and each bin stores one bounding interval per role
    covering the matches that overlap the bin. A match's search range is wider than a bin, so it cannot fit
    in a gap between those matches: it overlaps the bounding interval if and only if it overlaps one of them.
    """
    binned = project(
        rule_matches,
        "*",
        cell=f"explode(sequence(start DIV {reach}, stop DIV {reach}))",
    )
    role_bounds = aggregate(
        binned.withColumnRenamed("role", "other"),
        ["doc", "scope", "cell", "other"],
        hull_start="min(start)",
        hull_stop="max(stop)",
    )
    probes = project(
        rule_matches,
        "*",
        cell=f"explode(sequence(start DIV {reach} - 1, stop DIV {reach} + 1))",
    )
    is_near = f"other <> role AND hull_start <= stop + {reach} AND hull_stop >= start - {reach}"
    return aggregate(
        probes.join(role_bounds, ["doc", "scope", "cell"]),
        rule_matches.columns,
        linked_to=f"sort_array(collect_set(other) FILTER (WHERE {is_near}))",
    )
