"""Tests for the CLI. Loading through the CLI is covered in test_loads."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import main


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_readme_lists_every_query(request):
    readme = (request.config.rootpath / "README.md").read_text()
    assert not [name for name in QUERIES if f"| `{name}` |" not in readme]


def test_query_output_is_written_as_parquet(spark, sample_dir, tmp_path):
    main(
        ["query", "audit_finwire_counts", sample_dir, "--output", str(tmp_path / "out")]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(output_df.collect()) == sorted(
        QUERIES["audit_finwire_counts"](spark, sample_dir).collect()
    )


def test_out_of_order_batch_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Batch 2 cannot be loaded before batch 1"):
        main(["load", str(tmp_path), str(tmp_path / "warehouse"), "--batch", "2"])
