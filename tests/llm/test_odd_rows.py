"""Test that all document operators handle nulls, duplicate rows, column name conflicts and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.llm.credentials import find_credentials
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.tokens import encode
from tallyhouse.llm.vocabulary import Vocabulary
from tests.helpers import make_df
from tests.llm.corpora import generate_text

# The email address and token are fake test data.
SAMPLE_TEXT = f"{generate_text(1, 40)} MIT License kim@example.org token=abcdefgh"
INTERNAL_COLUMN_NAMES = [
    "doc",
    "id",
    "print",
    "start",
    "stop",
    "words",
    "value",
    "node",
    "original",
    "_n",
    "_gap",
    "_bytes",
]


def contamination(docs):
    return find_contamination(
        docs,
        make_df(docs.sparkSession, "item_id bigint, text string", [(1, "MIT license")]),
    )


# Each entry is (operator, a column it adds, a SQL predicate that must hold for SAMPLE_TEXT with doc_id 1).
OPERATORS = {
    "contamination": (contamination, "n_hit", "n_hit = 2"),
    "personal data": (find_personal_data, "personal_data", "size(personal_data) = 1"),
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs, steps=3)),
        "score",
        "score > 0",
    ),
    "licenses": (find_licenses, "licenses", "size(licenses) = 1"),
    "repeats": (remove_repeats, "removed", "length(kept_bytes) = length(text)"),
    "tokens": (
        lambda docs: encode(docs, Vocabulary.load(), common_words=0),
        "token_ids",
        "size(token_ids) < 200",
    ),
    "near copies": (find_near_duplicates, "kept", "kept AND n_rows = 2"),
    "credentials": (find_credentials, "credentials", "size(credentials) = 1"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_annotates_every_row_and_preserves_input_columns(spark, name):
    operator, output_column, predicate = OPERATORS[name]
    rows = [
        (1, SAMPLE_TEXT, "en"),
        (1, SAMPLE_TEXT, "en"),
        (1, "other", "fr"),
        (None, SAMPLE_TEXT, None),
        (None, None, None),
    ]
    rows += [
        (2, None, "en"),
        (3, "", "en"),
        (-(2**62), generate_text(2, 60_000, vocabulary=300), "fr"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    docs = docs.selectExpr(
        "*",
        *(f"'mine' AS {column}" for column in [*INTERNAL_COLUMN_NAMES, output_column]),
    )

    result_df = operator(docs)
    result_rows = result_df.selectExpr("*", f"{predicate} AS holds").collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.text, row.lang) for row in result_rows) == Counter(
        rows
    )
    assert all(
        row[column] == "mine" for row in result_rows for column in INTERNAL_COLUMN_NAMES
    )
    assert all(row[output_column] not in ("mine", None) for row in result_rows)
    assert [
        row.holds for row in result_rows if (row.doc_id, row.text) == (1, SAMPLE_TEXT)
    ] == [True, True]

    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
