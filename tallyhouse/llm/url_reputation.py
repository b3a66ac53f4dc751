"""URL filtering by explicit rules, falling back to the host's empirical-Bayes reputation.

Hosts roll up to registered domains, and domains to public suffixes. At each level, the bad-page rate
is modelled as a beta distribution around the parent's rate, with a prior strength estimated from the
data. Counts are aggregated bottom-up, then each level's posterior becomes the prior for the level
below, so a host with few or no labelled pages is shrunk towards the rate of related hosts.
No Python runs on the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import checkpoint
from tallyhouse.llm.words import lower_ascii
from tallyhouse.operators.relational import aggregate, with_columns, project, union_all
from tallyhouse.operators.sizing import broadcast_if_small


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


# Widely used public suffixes in Public Suffix List syntax: ``*`` matches any label, and ``!`` marks an
# exception to a wildcard rule. If no rule matches, the host's last label is its suffix.
COMMON_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
    ),
    *(
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
        "wordpress.com",
    ),
    *("*.sch.uk", "*.ck", "!www.ck", "s3.amazonaws.com"),
)

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "web")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Prior strengths in pages (pseudo-counts): bounds on the estimate, and the default when no two siblings have labels.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 200.0
_DEFAULT_PRIOR = 10.0


def extract_host(url: str) -> str:
    """Return SQL for the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return lower_ascii(
        f"coalesce(regexp_extract({url}, '{_HOST_PATH_PATTERN}', 1), '')"
    )


def extract_path(url: str) -> str:
    """Return SQL for the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return f"coalesce(regexp_extract({url}, '{_HOST_PATH_PATTERN}', 2), '')"


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    **options,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the ``compute_host_reputation`` columns for each ``url``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a page is
    blocked when the lower credible bound on its host's bad-page rate exceeds ``max_bad_share``. A URL that
    is null or lacks ``://`` has no host or reputation and is allowed. Duplicate rows are preserved, and
    other columns pass through unless an output column has the same name.
    """
    parsed_df = with_columns(
        pages_df, host=extract_host("url"), path=extract_path("url")
    )
    reputation_df = checkpoint(
        compute_host_reputation(parsed_df.select("host"), labels_df, **options)
    )
    scored_df = parsed_df.drop(*reputation_df.drop("host").columns).join(
        broadcast_if_small(reputation_df), "host", "left"
    )
    rule_match = _match_longest_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    return scored_df.withColumns(
        {
            "rule": rule_match.rule,
            "verdict": F.coalesce(rule_match.verdict, reputation_verdict),
        }
    )


def compute_host_reputation(
    hosts_df: DataFrame,
    labels_df: DataFrame,
    credibility: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return ``n_labelled``, posterior mean ``bad_share`` and lower bound ``bad_share_low`` per host in either input.

    ``labels_df`` has ``url`` and ``is_bad`` for each labelled page; rows with no host or label are ignored.
    The true rate exceeds the bound with a probability of about ``credibility``. Hosts that differ only in
    port, userinfo or a trailing dot share one reputation. With no labels at all, every ``bad_share`` is 0.5.
    ``suffixes`` can be the full Public Suffix List.
    """
    labelled_df = project(
        labels_df.filter("is_bad IS NOT NULL"),
        host=extract_host("url"),
        is_bad="boolean(is_bad)",
    )
    counts_df = aggregate(
        union_all([hosts_df.select("host"), labelled_df]).filter("host <> ''"),
        ["host"],
        pages="count(is_bad)",
        bad="count_if(is_bad)",
    )
    hierarchy_df = checkpoint(_with_ancestors(counts_df, suffixes))
    posteriors_df = _propagate_posteriors(_aggregate_up_hierarchy(hierarchy_df))
    return project(
        hierarchy_df.select("host", "site").join(posteriors_df, "site"),
        "host",
        n_labelled="bigint(pages)",
        bad_share="alpha / mass",
        bad_share_low=_beta_quantile("alpha", "(mass - alpha)", 1 - credibility),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def _with_ancestors(hosts_df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add a column for each hierarchy level. An IP address is its own domain, and all IP addresses share one suffix."""
    sites_df = with_columns(
        hosts_df,
        site=r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?$', '')",
    )
    sites_df = sites_df.withColumn("labels", _count_suffix_labels("site", suffixes))
    is_ip_address = r"site RLIKE r'^[0-9.]+$|^\['"
    return with_columns(
        sites_df,
        domain=f"if({is_ip_address}, site, substring_index(site, '.', -labels - 1))",
        suffix=f"if({is_ip_address}, '', substring_index(site, '.', -labels))",
        web="''",
    )


def _count_suffix_labels(site_col: str, suffixes: Collection[str]) -> Column:
    """Count the labels in the site's public suffix. Exception rules take precedence, then the longest match."""
    names_by_priority = defaultdict(list)
    for rule in suffixes:
        name = rule.removeprefix("!").removeprefix("*.")
        is_exception, num_name_labels = rule.startswith("!"), name.count(".") + 1
        names_by_priority[
            is_exception,
            num_name_labels + rule.startswith("*.") - is_exception,
            num_name_labels,
        ].append(name)
    suffix_matches = (
        F.when(
            F.substring_index(site_col, ".", -num_name_labels).isin(names),
            num_suffix_labels,
        )
        for (_, num_suffix_labels, num_name_labels), names in sorted(
            names_by_priority.items(), reverse=True
        )
    )
    return F.coalesce(*suffix_matches, F.lit(1))


def _aggregate_up_hierarchy(hosts_df: DataFrame) -> list[tuple[DataFrame, float]]:
    """Return the aggregated nodes and prior strength for each level, from sites upwards.

    Pages within a node are correlated, so their effective sample size is smaller than their count.
    ``sent`` is the fraction that counts towards the parent, which stops a large host from dominating its domain.
    """
    levels = []
    children_df = with_columns(hosts_df, sent="1D")
    for depth, parent_col in enumerate(_HIERARCHY_LEVELS[1:]):
        nodes_df = checkpoint(
            aggregate(
                children_df,
                _HIERARCHY_LEVELS[depth:],
                pages="sum(pages * sent)",
                bad="sum(bad * sent)",
            )
        )
        strength = _estimate_prior_strength(nodes_df, parent_col)
        children_df = with_columns(
            nodes_df, sent=f"{strength + 1}D / ({strength}D + greatest(pages, 1))"
        )
        levels.append((children_df, strength))
    return levels


def _estimate_prior_strength(nodes_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, in pages, from the overdispersion among sibling nodes (Kleinman, 1973).

    Each sibling's weight (``say``) saturates as its page count grows, so a large one cannot dominate the estimate.
    """
    siblings_df = with_columns(
        nodes_df.filter("pages > 0"),
        share="bad / pages",
        say=f"pages / (pages + {_DEFAULT_PRIOR}D)",
    )
    parent_stats_df = aggregate(
        siblings_df,
        [parent_col],
        size="count(*)",
        spread="sum(say * share * share) - pow(sum(say * share), 2) / sum(say)",
        variance="sum(say * share) * sum(say * (1 - share)) / pow(sum(say), 2)",
        chance="sum(say / pages) - sum(say * say / pages) / sum(say)",
        weight="sum(say) - sum(say * say) / sum(say)",
    )
    excess_variance, max_excess_variance = aggregate(
        parent_stats_df.filter("size > 1"),
        [],
        excess="sum(spread - variance * chance)",
        most="sum(variance * (weight - chance))",
    ).first()
    if max_excess_variance is None or max_excess_variance < 1e-9:
        return _DEFAULT_PRIOR
    correlation = max(excess_variance / max_excess_variance, 1 / (_STRONGEST_PRIOR + 1))
    return round(max(1 / correlation - 1, _WEAKEST_PRIOR), 6)


def _propagate_posteriors(levels: Sequence[tuple[DataFrame, float]]) -> DataFrame:
    """Return each site's beta posterior as ``alpha`` and ``mass`` (alpha + beta), from a uniform prior at the root."""
    posteriors_df = aggregate(
        levels[-1][0],
        ["web"],
        alpha="1 + sum(bad * sent)",
        mass="2 + sum(pages * sent)",
    )
    for (nodes_df, strength), (level_col, parent_col) in reversed(
        list(zip(levels, pairwise(_HIERARCHY_LEVELS), strict=True))
    ):
        # Leave each node's own counts out of its prior, which can be no stronger than the parent's remaining evidence.
        parents_df = broadcast_if_small(
            checkpoint(posteriors_df.select(parent_col, "alpha", "mass"))
        )
        leave_one_out_df = with_columns(
            nodes_df.join(parents_df, parent_col),
            alpha="alpha - bad * sent",
            mass="mass - pages * sent",
        )
        weighted_df = with_columns(
            leave_one_out_df, trust=f"{strength}D / ({strength}D + mass + 1)"
        )
        posteriors_df = project(
            weighted_df,
            level_col,
            "pages",
            alpha="alpha * trust + bad",
            mass="mass * trust + pages",
        )
    return posteriors_df


def _beta_quantile(alpha: str, beta: str, probability: float) -> str:
    """Return SQL that approximates a beta quantile with a Cornish-Fisher expansion of the log-odds.

    The cumulants of the log-odds are polygamma functions of the parameters.
    """

    def digamma(x: str) -> str:
        return f"(ln({x} + 0.5) - 1 / {x})"

    def trigamma(x: str) -> str:
        return f"(1 / ({x} + 0.5) + pow({x}, -2))"

    def tetragamma(x: str) -> str:
        return f"(-pow({x} + 0.5, -2) - 2 * pow({x}, -3))"

    z = NormalDist().inv_cdf(probability)
    variance = f"({trigamma(alpha)} + {trigamma(beta)})"
    skew = (
        f"{(z * z - 1) / 6}D * ({tetragamma(alpha)} - {tetragamma(beta)}) / {variance}"
    )
    return f"1 / (1 + exp(-({digamma(alpha)} - {digamma(beta)} + {z}D * sqrt({variance}) + {skew})))"
