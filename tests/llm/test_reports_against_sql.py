"""Test the reports against reference SQL on the sample tables, with edge-case rows and near-duplicates added."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.plain_sql import load_plain_sql
from tests.helpers import assert_same_rows
from tests.llm.corpora import stored

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG",
        "http://notorg/",
        "http://a.com?next=http://b.org/",
    ),
    *(
        "HTTPS://Ü.Example.ORG/es/x#y",
        "http://example.org/ES/",
        "http://myexample.org/en/12",
        "x://com/de/?a=/fr/",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "MIT-License, mit license; General  Public\nLICENSE",
    "MİT license",
    "Two words two WORDS",
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    base_row = stored(sample_dir, "embeddings")[0]
    base_vector = np.array(base_row["embedding"])
    steps = np.random.default_rng(0).normal(
        0, 0.2 * base_vector.std(), (12, len(base_vector))
    )
    vectors = [
        *(base_vector + steps.cumsum(axis=0)).tolist(),
        None,
        [0.0] * len(base_vector),
        [float("nan")] * len(base_vector),
    ]
    extra_rows = {
        "documents": [
            {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "benchmark": [
            {"item_id": 10**6, "text": "two, words"},
            {"item_id": 99, "text": "Words two"},
            {"item_id": -1},
        ],
        "pages": [
            {"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)
        ],
        "labels": [{}],
        "embeddings": [
            {**base_row, "vec_id": -i, "embedding": vector}
            for i, vector in enumerate(vectors, 1)
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        duplicated_rows = pa.Table.from_pylist(rows * 2, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, duplicated_rows]),
            data_dir / f"{name}.parquet",
        )
    return data_dir


@pytest.mark.parametrize(
    ("report", "statement", "derived"),
    [
        (queries.benchmark_contamination, "benchmark_contamination", []),
        (queries.benchmark_search, "benchmark_search", []),
        (queries.embedding_near_duplicates, "embedding_components", []),
        (queries.license_labels, "license_names", []),
        (
            queries.url_verdicts,
            "url_rules",
            ["if(rule IS NULL, NULL, verdict) AS rule_verdict"],
        ),
    ],
)
def test_report_matches_reference_sql_on_selected_columns(
    spark, corpus_dir, report, statement, derived
):
    with duckdb.connect() as conn:
        for path in corpus_dir.iterdir():
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = pa.table(conn.sql(load_plain_sql(statement)))
    actual = report(spark, str(corpus_dir)).selectExpr("*", *derived)
    assert_same_rows(actual.select(expected.column_names).toArrow(), expected)
