"""Command-line interface."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.analytics.history import look_up_history
from tallyhouse.analytics.trade_mart import refresh_trade_mart, trade_summary
from tallyhouse.catalog import QUERIES
from tallyhouse.plans.batch_load import LoadOptions
from tallyhouse.plans.erasure import get_inactive_customers, erase_customers
from tallyhouse.plans.intake import stage_extracts
from tallyhouse.plans.loading import MissingBatchError, load_batches, load_extracts
from tallyhouse.plans.publishing import publish_warehouse, sync_database
from tallyhouse.plans.reload import reload_batch
from tallyhouse.plans.repair import repair_failed_lookups
from tallyhouse.plans.summary import summarize_tables
from tallyhouse.quality.completeness import reconcile_row_counts
from tallyhouse.quality.constraints import ConstraintViolationError
from tallyhouse.quality.release import release_warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import iter_complete_batches
from tallyhouse.sources.feeds import Dialect
from tallyhouse.sources.staged import StagedFeeds
from tallyhouse.storage.database import DatabaseTable
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.deliveries import run_available_now
from tallyhouse.streaming.landing import build_landing_folder_writer
from tallyhouse.warehouse.tables import TABLES


def _build_dialect(arguments: argparse.Namespace) -> Dialect:
    return Dialect(
        quoted=not arguments.unquoted,
        numbered=arguments.numbered,
        escaped=arguments.escaped,
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    """Load one folder of extract files; batch 1 is the historical load."""
    options = LoadOptions(strict=arguments.strict)
    loaded = load_extracts(
        build_session(),
        arguments.folder,
        arguments.warehouse,
        arguments.batch,
        options,
        dialect=_build_dialect(arguments),
    )
    print(f"Batch {arguments.batch} {'loaded' if loaded else 'was already loaded'}.")


def _load_staged(arguments: argparse.Namespace) -> None:
    """Load all pending batches from a folder of staged Parquet feeds."""
    spark = build_session()
    batches = StagedFeeds(spark, arguments.data_dir).batches()
    loaded = load_batches(
        TableStore(spark, arguments.warehouse),
        batches,
        LoadOptions(strict=arguments.strict),
    )
    print(f"Batches loaded: {', '.join(map(str, loaded)) or 'none'}.")


def _follow(arguments: argparse.Namespace) -> None:
    """Watch a landing folder and load its batch folders (Batch1, Batch2, ...) as they arrive."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    options = LoadOptions(strict=arguments.strict)
    writer = build_landing_folder_writer(
        arguments.landing, warehouse, options, dialect=_build_dialect(arguments)
    )
    if arguments.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime="30 seconds").start().awaitTermination()


def _reload(arguments: argparse.Namespace) -> None:
    """Replace a loaded batch with a corrected folder, then reload later batches from their original sources."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    options = LoadOptions(strict=arguments.strict)
    folders = (arguments.folder, arguments.landing)
    _write_or_show(
        reload_batch(
            warehouse,
            arguments.batch,
            *folders,
            options,
            dialect=_build_dialect(arguments),
        ),
        arguments,
    )


def _repair(arguments: argparse.Namespace) -> None:
    """Repair failed dimension lookups by pointing facts at the member's first version or a placeholder."""
    _write_or_show(
        repair_failed_lookups(TableStore(build_session(), arguments.warehouse)),
        arguments,
    )


def _erase(arguments: argparse.Namespace) -> None:
    """Erase the personal data of customers, and list the folders with older copies for you to remove."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    if arguments.departed:
        customers = get_inactive_customers(warehouse.snapshot())
    else:
        customers = warehouse.spark.read.csv(
            arguments.customers, "customer_id bigint", mode="FAILFAST"
        )
    print(*erase_customers(warehouse, customers).superseded, sep="\n")


def _reconcile(arguments: argparse.Namespace) -> None:
    """Reconcile the row counts of staged feeds against the warehouse, listing batches with lost rows first."""
    spark = build_session()
    row_counts = reconcile_row_counts(
        StagedFeeds(spark, arguments.data_dir), TableStore(spark, arguments.warehouse)
    )
    _write_or_show(
        row_counts.orderBy(row_counts.lost == 0, "source", "batch_no"), arguments
    )


def _release(arguments: argparse.Namespace) -> None:
    """Copy the rows that satisfy the declared constraints to a new folder, and quarantine the rest there."""
    spark = build_session()
    snapshot = TableStore(spark, arguments.warehouse).snapshot()
    _write_or_show(
        release_warehouse(snapshot, TableStore(spark, arguments.release)), arguments
    )


def _summary(arguments: argparse.Namespace) -> None:
    """Show the row count and control totals of every warehouse table."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    snapshot = (
        warehouse.after_batch(arguments.batch)
        if arguments.batch
        else warehouse.snapshot()
    )
    summarize_tables(snapshot).orderBy("table_name").show(len(TABLES), truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the current warehouse snapshot to a relational database."""
    snapshot = TableStore(build_session(), arguments.warehouse).snapshot()
    rows_written = publish_warehouse(
        snapshot, arguments.url, arguments.table or TABLES, arguments.text_length
    )
    for table, row_count in rows_written.items():
        print(f"{table}: {row_count} rows written")


def _sync(arguments: argparse.Namespace) -> None:
    """Sync the warehouse to a database copy without surrogate keys, and report every key that changed."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    _write_or_show(
        sync_database(warehouse, arguments.url, text_length=arguments.text_length),
        arguments,
    )


def _mart(arguments: argparse.Namespace) -> None:
    """Incrementally refresh the trade summary mart from the warehouse."""
    spark = build_session()
    mart = TableStore(spark, arguments.mart)
    refresh_trade_mart(mart, TableStore(spark, arguments.warehouse).snapshot())
    _write_or_show(trade_summary(mart.snapshot()), arguments)


def _lookup(arguments: argparse.Namespace) -> None:
    """Look up balances and quotes for a CSV of requests like account,17,2022-06-30 or security,ABC,2022-06-30."""
    warehouse = TableStore(build_session(), arguments.warehouse)
    schema = "kind string, member string, as_of_date date"
    requests = warehouse.spark.read.csv(arguments.requests, schema, mode="FAILFAST")
    _write_or_show(look_up_history(warehouse, requests), arguments)


def _unused(arguments: argparse.Namespace) -> None:
    """List the warehouse folders that no batch snapshot references."""
    print(
        *TableStore(build_session(), arguments.warehouse).unused_folders(
            arguments.from_batch
        ),
        sep="\n",
    )


def _stage(arguments: argparse.Namespace) -> None:
    """Convert the complete batches in a landing folder to staged Parquet feeds for querying."""
    if not (
        folders := list(
            iter_complete_batches(
                build_session(), arguments.landing, dialect=_build_dialect(arguments)
            )
        )
    ):
        raise MissingBatchError(f"{arguments.landing} has no complete first batch.")
    stage_extracts(folders, arguments.data_dir)


def _query(arguments: argparse.Namespace) -> None:
    """Run a query over a folder of staged Parquet feeds."""
    _write_or_show(
        QUERIES[arguments.name](build_session(), arguments.data_dir), arguments
    )


def _queries(arguments: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:31} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A brokerage warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load = add_command("load", _load, "folder", "warehouse")
    reload = add_command("reload", _reload, "folder", "warehouse")
    reload.add_argument(
        "--landing", help="where the folders of later batches are, if they have moved"
    )
    for batch_parser in (load, reload):
        batch_parser.add_argument(
            "--batch", type=int, required=True, help="the folder's batch number"
        )
    follow = add_command("follow", _follow, "landing", "warehouse")
    follow.add_argument(
        "--once",
        action="store_true",
        help="stop after the batches that have already arrived",
    )
    for load_parser in (
        load,
        reload,
        follow,
        add_command("load-staged", _load_staged, "data_dir", "warehouse"),
    ):
        load_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail a batch that breaks a constraint",
        )
    for extract_parser in (
        load,
        reload,
        follow,
        add_command("stage", _stage, "landing", "data_dir"),
    ):
        extract_parser.add_argument(
            "--unquoted",
            action="store_true",
            help="take quotes in pipe-separated files as text",
        )
        extract_parser.add_argument(
            "--numbered",
            action="store_true",
            help="first-batch lines start with a record number",
        )
        extract_parser.add_argument(
            "--escaped",
            action="store_true",
            help="line breaks within text are percent-encoded",
        )
    add_command("summary", _summary, "warehouse").add_argument(
        "--batch", type=int, help="as of this batch"
    )
    unused = add_command("unused", _unused, "warehouse")
    unused.add_argument(
        "--from-batch",
        type=int,
        default=0,
        help="give up the states after earlier batches",
    )
    publish = add_command("publish", _publish, "warehouse", "url")
    sync = add_command("sync", _sync, "warehouse", "url")
    publish.add_argument(
        "--table",
        action="append",
        choices=TABLES,
        metavar="TABLE",
        help="only this table",
    )
    for database_parser in (publish, sync):
        database_parser.add_argument(
            "--text-length",
            type=int,
            default=DatabaseTable.text_length,
            help="width of text columns",
        )
    mart = add_command("mart", _mart, "warehouse", "mart")
    lookup = add_command("lookup", _lookup, "warehouse", "requests")
    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    repair = add_command("repair", _repair, "warehouse")
    reconcile = add_command("reconcile", _reconcile, "data_dir", "warehouse")
    release = add_command("release", _release, "warehouse", "release")
    for report_parser in (
        query,
        reload,
        repair,
        reconcile,
        release,
        sync,
        mart,
        lookup,
    ):
        report_parser.add_argument(
            "--output",
            help="write Parquet to this new folder instead of showing the first rows",
        )
    erase_group = add_command(
        "erase", _erase, "warehouse"
    ).add_mutually_exclusive_group(required=True)
    erase_group.add_argument(
        "--customers", metavar="FILE", help="a file with one customer id per line"
    )
    erase_group.add_argument(
        "--departed", action="store_true", help="all whose current version is inactive"
    )
    add_command("queries", _queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (MissingBatchError, ConstraintViolationError, FileNotFoundError) as error:
        raise SystemExit(f"Not loaded: {error}") from None
