"""Write one corpus report as Parquet: ``python -m tallyhouse.llm REPORT DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import scratch_scope

REPORTS = (
    queries.benchmark_contamination,
    queries.benchmark_search,
    queries.credential_spans,
    queries.document_languages,
    queries.document_shards,
    queries.document_tokens,
    queries.embedding_near_duplicates,
    queries.license_labels,
    queries.personal_data_spans,
    queries.repeated_passages,
    queries.text_near_duplicates,
    queries.url_verdicts,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Write a corpus report as Parquet."
    )
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in reports.items():
        subparser = subparsers.add_parser(
            name, help=report.__doc__.splitlines()[0], description=report.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with the corpus tables, such as documents.parquet",
        )
        subparser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.report)
    with scratch_scope():
        reports[arguments.report](spark, arguments.data_dir).write.parquet(
            arguments.output_dir
        )


if __name__ == "__main__":
    main()
