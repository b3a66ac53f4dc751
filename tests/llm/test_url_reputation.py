"""Tests for URL rule matching and hierarchical host reputation. All hosts and labels are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_reputation import UrlRule, classify_urls
from tests.helpers import make_df
from tests.llm.corpora import collect_sorted, stored


def score_test_urls(spark, urls, label_counts=(), rules=()):
    """Classify ``urls``, given ``label_counts`` as (host, bad pages, total labelled pages) tuples."""
    labels = [
        (f"http://{host}/{n}", n < bad)
        for host, bad, total in label_counts
        for n in range(total)
    ]
    labels = make_df(
        spark,
        "url string, is_bad boolean",
        [*labels, (None, True), ("http://a.net/", None)],
    )
    pages = make_df(spark, "page_id bigint, url string", enumerate(urls))
    return collect_sorted(classify_urls(pages, labels, rules), "page_id")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/5?x=/y": (
            "www.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123#top": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/23": ("example.org", "/en/23", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/", "block"),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = score_test_urls(spark, cases, rules=URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


SPAM_HOSTS = [(f"h{n}.spam.co.uk", 19, 20) for n in range(8)]
BENIGN_HOSTS = [(f"h{n}.fine{n % 5}.co.uk", 1, 20) for n in range(40)]


def test_host_with_few_labels_inherits_domain_reputation(spark, tiny_tasks):
    cases = {
        "http://new.spam.co.uk/": "block",
        "http://me@H0.spam.co.uk.:8080/": "block",
        "http://h0.spam.co.uk/vetted/1": "allow",
        "http://new.fine1.co.uk/": "allow",
        "http://unlucky.fine0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    label_counts = [*SPAM_HOSTS, *BENIGN_HOSTS, ("unlucky.fine0.co.uk", 2, 2)]
    rows = score_test_urls(
        spark, cases, label_counts, [UrlRule("allow", "spam.co.uk", "/vetted/")]
    )
    assert [row.verdict for row in rows] == list(cases.values())
    assert [row.n_labelled for row in rows] == [0, 20, 20, 0, 2, 0, 0]
    assert all(0 <= row.bad_share_low < row.bad_share < 1 for row in rows)


def test_large_bad_host_is_blocked_without_blocking_sibling_hosts(spark):
    urls = [f"http://{host}.fine1.co.uk/" for host in ("hacked", "h1", "new")]
    rows = score_test_urls(
        spark, urls, [*SPAM_HOSTS, *BENIGN_HOSTS, ("hacked.fine1.co.uk", 1900, 2000)]
    )
    assert [row.verdict for row in rows] == ["block", "allow", "allow"] and rows[
        2
    ].bad_share < 0.3


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = random.Random(11)
    true_rates = [rng.betavariate(2, 6) for _ in range(5000)]
    label_counts = [
        (f"h{n}.one.net", sum(rng.random() < rate for _ in range(6)), 6)
        for n, rate in enumerate(true_rates)
    ]
    rows = score_test_urls(
        spark, [f"http://{host}/" for host, _, _ in label_counts], label_counts
    )
    raw_error = sum(
        (bad / total - rate) ** 2
        for (_, bad, total), rate in zip(label_counts, true_rates)
    )
    assert (
        sum((row.bad_share - rate) ** 2 for row, rate in zip(rows, true_rates))
        < 0.55 * raw_error
    )
    assert sum(
        row.bad_share_low < rate for row, rate in zip(rows, true_rates)
    ) / 5000 == pytest.approx(0.95, abs=0.02)


def compute_reference_posteriors(counts):
    """Return each leaf's beta parameters from its (bad, total) page counts, keyed by its path from the root."""

    def estimate_prior_strength(level):
        sibling_counts = defaultdict(list)
        excess_variance = 0
        max_variance = 0
        for node, evidence in level.items():
            sibling_counts[node[:-1]].append(evidence)
        for bad, total in (
            np.array(siblings).T
            for siblings in sibling_counts.values()
            if len(siblings) > 1
        ):
            weights = total / (total + 10)
            mean = np.average(bad / total, weights=weights)
            adjusted_weights = weights * (1 - weights / weights.sum())
            excess_variance += (
                weights @ (bad / total - mean) ** 2
                - mean * (1 - mean) * (adjusted_weights / total).sum()
            )
            max_variance += (
                mean * (1 - mean) * (adjusted_weights - adjusted_weights / total).sum()
            )
        return max(1 / max(excess_variance / max_variance, 1 / 201) - 1, 2)

    def compute_posteriors(level):
        if () in level:
            return {(): level[()] + [1, 2]}
        strength = estimate_prior_strength(level)
        parent_level = defaultdict(float)
        messages = {
            node: evidence * (strength + 1) / (strength + max(evidence[1], 1))
            for node, evidence in level.items()
        }
        for node, message in messages.items():
            parent_level[node[:-1]] += message
        parent_posteriors = compute_posteriors(parent_level)
        priors = {node: parent_posteriors[node[:-1]] - messages[node] for node in level}
        return {
            node: prior * strength / (strength + prior[1] + 1) + level[node]
            for node, prior in priors.items()
        }

    leaves = compute_posteriors(
        {node: np.array(evidence, float) for node, evidence in counts.items()}
    )
    return [(alpha, concentration - alpha) for alpha, concentration in leaves.values()]


def test_rules_and_posteriors_match_reference_implementation(spark):
    rng, counts = random.Random(7), {}
    for suffix in (
        "com",
        "org",
        "co.uk",
        "s3.amazonaws.com",
        "kent.sch.uk",
        "york.sch.uk",
        "co.ck",
        "ck",
    ):
        for domain in ["www"] if suffix == "ck" else ["example", "one", "two"]:
            bad_rate = rng.betavariate(1, 1)
            for host, num_pages in enumerate(rng.choices([1, 4, 30, 200], k=4)):
                counts[suffix, domain, f"h{host}"] = (
                    sum(rng.random() < bad_rate for _ in range(num_pages)),
                    num_pages,
                )
    hosts = [".".join(reversed(node)) for node in counts]
    paths = rng.choices(["/", "/es/1", "/en/12", "/fr/", "/de/x", ""], k=len(hosts))
    label_counts = [
        (host, *host_counts) for host, host_counts in zip(hosts, counts.values())
    ]
    rows = score_test_urls(
        spark,
        [f"http://{host}{path}" for host, path in zip(hosts, paths)],
        label_counts,
        URL_RULES,
    )
    for row, host, path, (alpha, beta) in zip(
        rows, hosts, paths, compute_reference_posteriors(counts), strict=True
    ):
        samples = np.random.default_rng(0).beta(alpha, beta, 50_000)
        assert row.bad_share == pytest.approx(alpha / (alpha + beta), abs=1e-6)
        assert row.bad_share_low == pytest.approx(np.quantile(samples, 0.05), abs=0.02)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback_rule = UrlRule("block" if row.bad_share_low > 0.5 else "allow", "")
        expected_rule = max(
            matching_rules,
            key=lambda rule: len(rule.host + rule.path),
            default=fallback_rule,
        )
        assert (row.rule or "", row.verdict) == (
            expected_rule.host + expected_rule.path,
            expected_rule.verdict,
        )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "net", "/a/"), UrlRule("allow", "a.net", "/")]
    verdicts = [
        score_test_urls(spark, ["http://a.net/a/"], rules=ordered_rules)[0].verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == ["block", "allow"]


def test_report_blocks_bad_host_without_matching_rule(spark, tmp_path):
    hosts = ["spam.example.net"] * 40 + [f"h{i % 8}.example.net" for i in range(160)]
    pages = [
        (page_id, f"http://{host}/en/{page_id}") for page_id, host in enumerate(hosts)
    ]
    labels = [(doc_id, 1, int(doc_id < 40)) for doc_id in range(0, len(hosts), 2)]
    make_df(spark, "page_id bigint, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = collect_sorted(url_verdicts(spark, str(tmp_path)), "page_id")
    assert [(row.rule, row.verdict) for row in rows] == [(None, "block")] * 40 + [
        (None, "allow")
    ] * 160


def test_handles_empty_input_duplicates_and_column_name_collisions(spark):
    labels = make_df(spark, "url string, is_bad boolean", [])
    schema = "page_id bigint, url string, host int, bad_share string, site string"
    assert classify_urls(make_df(spark, schema, []), labels).isEmpty()
    pages = make_df(
        spark, schema, [(None, "http://a.net/" + "x" * 100_000, 1, "mine", "mine")] * 2
    )
    assert [
        (row.host, row.bad_share, row.site)
        for row in classify_urls(pages, labels).collect()
    ] == [("a.net", 0.5, "mine")] * 2


def test_report_classifies_every_page(spark, sample_dir):
    rows = collect_sorted(url_verdicts(spark, sample_dir), "page_id")
    assert [row.page_id for row in rows] == sorted(
        page["page_id"] for page in stored(sample_dir, "pages")
    )
    assert {row.verdict for row in rows} == {"allow", "block"} and any(
        row.n_labelled for row in rows
    )
