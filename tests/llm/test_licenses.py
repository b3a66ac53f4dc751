"""Test license detection against a naive name search, hand-edited notices and reference diagonal voting."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

from tallyhouse.llm.license_templates import FAMILY_NAME_TEMPLATES, NOTICE_TEMPLATES
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.queries import license_labels
from tests.llm.corpora import make_documents, collect_sorted, plain_words, generate_text

MIT = plain_words(NOTICE_TEMPLATES[0].text)


def test_report_finds_every_license_name_occurrence(spark, tmp_path, tiny_tasks):
    rng = random.Random(3)
    words = [
        "MIT",
        "license",
        "License.",
        "apache",
        "general",
        "Public",
        "licenses",
        "émit",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(200))) for _ in range(40)]
    texts += [None, "", "mit license " * 50, "Licensed under CC BY-NC 4.0."]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_sorted(license_labels(spark, str(tmp_path)))
    for tokens, row in zip(map(plain_words, texts), report, strict=True):
        matches = [
            (pos, template.label)
            for template in FAMILY_NAME_TEMPLATES
            for pos in range(len(tokens))
            if tokens[pos : pos + len(template.text.split())]
            == template.text.lower().split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        assert row[1:6] == (
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )
    assert [(row.labels, row.score) for row in report[-4:]] == [
        ("", 0),
        ("", 0),
        ("mit", 1),
        ("cc-by-nc", 1),
    ]


def test_exact_notice_outranks_similar_templates(spark):
    texts = [
        f"{generate_text(1, 20)} {notice.text} {generate_text(2, 20)}"
        for notice in NOTICE_TEMPLATES
    ]
    for notice, row in zip(
        NOTICE_TEMPLATES,
        collect_sorted(find_licenses(make_documents(spark, texts), NOTICE_TEMPLATES)),
        strict=True,
    ):
        assert [(match.label, match.start, match.score) for match in row.licenses] == [
            (notice.label, 20, 1)
        ]


def test_edits_shift_votes_to_adjacent_diagonals(spark):
    edited = [
        *MIT[:20],
        "and",
        "entirely",
        "so",
        *MIT[20:40],
        *MIT[45:65],
        "indeed",
        *MIT[65:],
    ]
    scattered = [
        word
        for pos in range(0, len(MIT), 4)
        for word in (*MIT[pos : pos + 4], *generate_text(pos, 30).split())
    ]
    texts = [
        " ".join(words)
        for words in (edited, MIT + MIT, MIT[:15], scattered, sorted(MIT))
    ]
    matches_by_doc = [
        row.licenses
        for row in collect_sorted(
            find_licenses(make_documents(spark, texts), NOTICE_TEMPLATES)
        )
    ]
    assert [
        [(match.start, match.stop) for match in matches] for matches in matches_by_doc
    ] == [
        [(0, len(edited))],
        [(0, len(MIT)), (len(MIT), 2 * len(MIT))],
        [],
        [],
        [],
    ]
    assert 0.8 < matches_by_doc[0][0].score < 1
    assert (
        find_licenses(make_documents(spark, texts[:1]), NOTICE_TEMPLATES, max_drift=0)
        .first()
        .licenses
        == []
    )


def compute_reference_vote(words, template, max_drift=8):
    """Compare every word trigram with every template trigram, then verify each band of diagonals."""
    diagonals = defaultdict(list)
    bands = []
    matches = []
    for pos in range(len(words) - 2):
        for template_pos in range(len(template) - 2):
            if words[pos : pos + 3] == template[template_pos : template_pos + 3]:
                diagonals[pos - template_pos].append((pos, template_pos))
    for prev_diagonal, diagonal in pairwise([-(10**6), *sorted(diagonals)]):
        bands += [[]] * (diagonal - prev_diagonal > max_drift)
        bands[-1] += diagonals[diagonal]
    for band in bands:
        start, stop = min(band)[0], max(band)[0] + 3
        bigrams = set(pairwise(words[start:stop]))
        template_bigrams = set(pairwise(template))
        score = (
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        )
        if (
            len({template_pos for _, template_pos in band}) >= 0.3 * (len(template) - 2)
            and score >= 0.6
        ):
            matches.append((start, stop, score))
    return sorted(matches)


def test_randomly_edited_notices_match_reference_voting(spark):
    rng, texts = random.Random(6), []
    for edits in range(60):
        words = list(MIT)
        for pos in (rng.randrange(len(words)) for _ in range(edits // 2)):
            words[pos : pos + rng.randrange(3)] = generate_text(
                pos, rng.randrange(3)
            ).split()
        texts.append(
            [
                *generate_text(edits, 15).split(),
                *words,
                *generate_text(-edits, 15).split(),
            ]
        )
    rows = collect_sorted(
        find_licenses(make_documents(spark, map(" ".join, texts)), NOTICE_TEMPLATES[:1])
    )
    expected = [compute_reference_vote(words, MIT) for words in texts]
    assert [
        [(match.start, match.stop, match.score) for match in row.licenses]
        for row in rows
    ] == expected
    assert 20 < sum(map(len, expected)) < 60


def test_ties_resolve_to_first_listed_template(spark):
    duplicate_templates = [
        NOTICE_TEMPLATES[0]._replace(label=label) for label in ("zeta", "alpha")
    ]
    (match,) = (
        find_licenses(
            make_documents(spark, [NOTICE_TEMPLATES[0].text]), duplicate_templates
        )
        .first()
        .licenses
    )
    assert match.label == "zeta"
