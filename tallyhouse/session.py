"""Spark session configuration and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Keep streaming state in RocksDB instead of on the executor heap, and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen for wide rows often exceeds that.
# With this limit, Spark falls back to per-operator execution, whose methods are short enough to be compiled.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings only affect performance and disk usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODEGEN_SETTINGS,
    **STATE_STORE_SETTINGS,
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``with_settings``, but apply only the settings that the session has not already set."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return with_settings(spark, missing_settings)


def start_in_background(spark: SparkSession, job: Callable[[], T]) -> Future[T]:
    """Run a function that triggers Spark actions in a background thread, inheriting the caller's job group."""
    executor = ThreadPoolExecutor(1)
    try:
        return executor.submit(
            copy_context().run, inheritable_thread_target(spark)(job)
        )
    finally:
        executor.shutdown(wait=False)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    futures = [start_in_background(spark, job) for job in jobs]
    wait(futures)
    return [future.result() for future in futures]
