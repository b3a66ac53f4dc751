"""Tests that loads keep Spark's generated methods small enough for JIT compilation."""

from __future__ import annotations

import pytest

from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.historical import HistoricalLoad
from tallyhouse.plans.loading import load_batches
from tallyhouse.session import with_settings
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.store import TableStore

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("own, in_force", [(None, "8000"), ("20000", "20000")])
def test_load_sets_huge_method_limit_unless_already_configured(
    spark, sample_dir, tmp_path, own, in_force
):
    def make_tax_rate_load(*args):
        return HistoricalLoad(*args, only=["tax_rate"])

    observed_limits = []
    options = LoadOptions(
        on_written=lambda batch_no, step: observed_limits.append(
            spark.conf.get(HUGE_METHOD_LIMIT_SETTING)
        )
    )
    first_batch = [StagedFeeds(spark, sample_dir).batch(1)]
    with with_settings(spark, {HUGE_METHOD_LIMIT_SETTING: own or "1"}):
        if not own:
            spark.conf.unset(HUGE_METHOD_LIMIT_SETTING)
        load_batches(
            TableStore(spark, str(tmp_path)),
            first_batch,
            options,
            first=make_tax_rate_load,
        )
        assert (
            observed_limits == [in_force]
            and spark.conf.get(HUGE_METHOD_LIMIT_SETTING, None) == own
        )
