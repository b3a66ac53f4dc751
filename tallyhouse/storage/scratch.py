"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage.files import TemporaryFolder

# Row ID for materialized DataFrames. It distinguishes duplicate rows and is stable across reads.
ROW_POSITION_HASH = "xxhash64(_metadata.file_name, _metadata.row_index)"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted when the application or the enclosing ``scratch_scope`` exits."""
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    if scope := _SCOPE.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    Besides truncating lineage, this gives Spark accurate size statistics for choosing broadcast joins
    and enables column pruning in later steps.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"count_if({condition}) AS matches"))
    )
    return materialized_df, observation.get["matches"]
