"""Shared helpers for corpus operators: document keys, checkpointing and joining results back to documents.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- each input row produces one output row, so empty input produces empty output;
- null text is treated as empty, and long texts are never truncated;
- rows with the same id and text are treated as one document and all receive the same result;
- different texts with the same id are separate documents, and null ids sort last;
- other columns pass through, but a result column overwrites an input column of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import with_columns, project
from tallyhouse.operators.sizing import repartition_for_compute
from tallyhouse.session import with_settings
from tallyhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    create_scratch_folder,
    scratch_scope,
)

NULL_ID_SENTINEL = 2**63 - 1
DOCUMENT_KEY = f"named_struct('id', coalesce(CAST(doc_id AS BIGINT), {NULL_ID_SENTINEL}L), 'print', xxhash64(text))"

# Shuffle files are never read again after a checkpoint, so clean them up to free disk space.
_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the ``text`` of each row, replacing null text with an empty string."""
    return project(
        repartition_for_compute(docs.select("doc_id", "text")),
        doc=DOCUMENT_KEY,
        text="coalesce(text, '')",
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back, truncating its lineage."""
    with with_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(df)


def checkpoint_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count the rows matching ``condition`` in the same pass."""
    with with_settings(df.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize_and_count(df, condition)


def checkpoint_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df`` and delete the intermediate tables it wrote."""
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    with scratch_scope(), with_settings(spark, _CHECKPOINT_SETTINGS):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` onto ``docs``. ``findings`` must be checkpointed and have at most one row per ``doc``."""
    join_key = temp_column_name()
    findings = findings.withColumnRenamed("doc", join_key)
    keyed_docs = with_columns(docs.drop(*findings.columns), **{join_key: DOCUMENT_KEY})
    return keyed_docs.join(findings, join_key, "left").drop(join_key)
