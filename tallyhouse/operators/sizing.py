"""Size-based execution heuristics that use file sizes or known row counts without triggering a Spark job."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize

# Inputs up to this size fit in a single task, regardless of key skew.
SMALL_INPUT_SETTING = "spark.tallyhouse.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 5 << 20

# Minimum input size that justifies a separate task, even for compute-heavy work.
_MIN_TASK_BYTES = 128 << 10

# Target number of output rows per task for steps that fan out their input.
TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough in total for a single task."""
    return _get_input_bytes(df, tasks=1) is not None


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small enough that recomputing it is cheaper.

    Use this for DataFrames that are read several times, and for an aggregate joined to skewed data on
    its grouping key: Spark only splits a skewed join if neither side is already partitioned.
    """
    return df if is_small(df) else materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise let Spark choose the join strategy."""
    return df.hint("broadcast") if is_small(df) else df


def repartition_for_compute(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ``df`` for compute-heavy work, by ``key`` if one is given.

    Spark sizes tasks by bytes, which leaves most cores idle on a modest input whose rows are slow
    to process or fan out. Such an input gets up to one partition per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _get_input_bytes(df, tasks=cores)
    if input_bytes is not None and input_bytes >= 2 * _MIN_TASK_BYTES:
        return df.repartition(min(cores, input_bytes // _MIN_TASK_BYTES), *key)
    return df.repartition(*key) if key else df


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows with bounded memory per task.

    Spark sizes tasks by input bytes, which does not account for the number of rows they produce.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def _get_input_bytes(df: DataFrame, tasks: int) -> int | None:
    """Return the total input file size, or None if there are no files or they exceed the budget for ``tasks`` tasks."""
    spark = df.sparkSession
    max_bytes = tasks * int(
        spark.conf.get(SMALL_INPUT_SETTING, str(_DEFAULT_SMALL_INPUT_BYTES))
    )
    total_bytes = 0
    # The file list stays in the JVM, so even with a million files only the inspected paths are transferred.
    for file in df._jdf.inputFiles():
        total_bytes += Location(spark, unquote(file)).size()
        if total_bytes > max_bytes:
            return None
    return total_bytes or None
