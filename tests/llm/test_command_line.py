"""Tests for the report command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse.llm.__main__ import REPORTS, main
from tests.llm.corpora import make_documents, stored


def test_writes_report_as_parquet(spark, tmp_path):
    # This is a fake token.
    make_documents(spark, ["token=abcdefgh", "clean"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["credential_spans", str(tmp_path), f"{tmp_path}/report.parquet"])
    assert {row["doc_id"]: row["spans"] for row in stored(str(tmp_path), "report")} == {
        0: "assign:0:14",
        1: "",
    }


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {report.__name__ for report in REPORTS} <= set(
        capsys.readouterr().out.split()
    )
