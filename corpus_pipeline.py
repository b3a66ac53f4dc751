"""From raw documents to token ids: language filter, near-copy removal, decontamination, redaction, encoding.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output. ``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table, checkpoint
from tallyhouse.llm.credentials import redact_credentials
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import filter_by_language_score, train_language_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.tokens import tokenize
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.relational import with_columns
from tallyhouse.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled languages and drop texts that match none of them, contain no letters or are null.

    Texts are scored in full, without truncation. Duplicate rows get the same result, and the threshold is inclusive.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document of each group sharing 80% of its five-word shingles.

    Texts are compared without truncation, and those with no words are all kept. Ties on id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept.

    A single match anywhere drops the document, regardless of its length. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for null text), without dropping any rows.

    Texts are scanned without truncation. Overlapping or adjacent matches are merged into one redaction.
    """
    return with_columns(redact_credentials(docs), n_chars="bigint(length(text))")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids (none for null text) and verify that they decode to the original text.

    The ids match the model's output for texts and words of any length. Tied merges are applied leftmost first.
    """
    return tokenize(docs, Vocabulary.load())


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
