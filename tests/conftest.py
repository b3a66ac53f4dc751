"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.loading import load_batches, load_extracts
from tallyhouse.session import build_session, with_settings
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.store import TableStore
from tests.awkward_feeds import write_edge_case_feeds
from tests.extract_files import deliver
from tests.helpers import SMALL_TASK_SETTINGS, copy_warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir, tmp_path_factory) -> TableStore:
    """All batches of the awkward feeds, loaded with hot keys split."""
    warehouse = TableStore(spark, str(tmp_path_factory.mktemp("awkward-warehouse")))
    with with_settings(spark, SMALL_TASK_SETTINGS):
        assert load_batches(warehouse, StagedFeeds(spark, awkward_dir).batches()) == [
            1,
            2,
            3,
            4,
        ]
    return warehouse


@pytest.fixture(scope="session")
def history(spark, tmp_path_factory) -> TableStore:
    """Return a warehouse loaded with the first hand-written batch."""
    root = tmp_path_factory.mktemp("history")
    main(["load", deliver(root, 1), str(root / "warehouse"), "--batch", "1"])
    return TableStore(spark, str(root / "warehouse"))


@pytest.fixture(scope="session")
def updated(spark, history, tmp_path_factory) -> TableStore:
    """Return a copy of the ``history`` warehouse after an uninterrupted load of the second batch."""
    root = tmp_path_factory.mktemp("updated")
    warehouse = copy_warehouse(history, root)
    assert load_extracts(spark, deliver(root, 2), warehouse.root, 2)
    return warehouse


@pytest.fixture
def tiny_tasks(spark):
    with with_settings(spark, SMALL_TASK_SETTINGS):
        yield
