"""Test the pipeline end to end on the sample documents, with an injected test case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import read_table, checkpoint
from tallyhouse.llm.tokens import decode
from tallyhouse.llm.vocabulary import Vocabulary
from tests.helpers import make_df, values
from tests.llm.corpora import stored

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def planted_dir(spark, sample_dir, tmp_path_factory):
    english_texts = [
        row["text"] for row in stored(sample_dir, "documents") if row["lang"] == "en"
    ]
    clean_texts = [
        " ".join(" ".join(english_texts).split()[n::97][:200]) for n in range(4)
    ]
    benchmark_text = max(
        (row["text"] for row in stored(sample_dir, "benchmark")), key=len
    )
    # The password is fake test data.
    texts = [
        clean_texts[0],
        f"{clean_texts[0]} end",
        f"{clean_texts[1]} {benchmark_text}",
        f"{clean_texts[2]} password: hunter22",
        "123 456",
        None,
    ]
    rows = [(10_000 + i, text, "en", None, None) for i, text in enumerate(texts)]
    # Two very long texts whose last words determine whether they are redacted or dropped.
    long_texts = [
        " ".join(random.Random(seed).choices(" ".join(clean_texts).split(), k=40_000))
        for seed in range(2)
    ]
    rows += [
        (10_007, f"{long_texts[0]} token=abcdefgh", "en", None, None),
        (10_008, f"{long_texts[1]} {benchmark_text}", "en", None, None),
    ]
    injected_df = make_df(
        spark, COLUMNS, rows + [(10_006, clean_texts[3], None, None, None)] * 2
    )
    data_dir = tmp_path_factory.mktemp("planted")
    read_table(spark, sample_dir, "documents").unionByName(injected_df).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    read_table(spark, sample_dir, "benchmark").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, planted_dir):
    result_df = corpus_pipeline.run(spark, planted_dir)
    assert result_df.filter(
        "NOT round_trip"
    ).isEmpty() and result_df.count() > 0.75 * len(stored(planted_dir, "documents"))
    injected_df = result_df.filter("doc_id >= 10000").withColumn(
        "text", decode("token_ids", Vocabulary.load())
    )
    assert values(
        injected_df, "doc_id", "endswith(text, ' [SECRET]')", by="doc_id"
    ) == [
        (10_000, False),
        (10_003, True),
        (10_006, False),
        (10_007, True),
    ]


def test_stages_preserve_input_columns(spark, planted_dir):
    conflicting_columns = [
        "score",
        "lang_pred",
        "kept",
        "contaminated",
        "credentials",
        "original",
        "row",
        "token_ids",
        "carried",
    ]
    docs = read_table(spark, planted_dir, "documents").filter("doc_id >= 10000")
    input_df = docs = docs.selectExpr(
        "*", *(f"'mine' AS {column}" for column in conflicting_columns)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
    assert (
        values(docs, *conflicting_columns) == [("mine",) * len(conflicting_columns)] * 4
    )
    assert (
        values(corpus_pipeline.encode_pieces(spark, docs, planted_dir), "round_trip")
        == [True] * 4
    )


def test_empty_corpus_produces_no_tokens(spark, planted_dir):
    docs = make_df(spark, COLUMNS, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, planted_dir))
    assert docs.collect() == [] and "token_ids" in docs.columns
