"""Logic shared by the historical and incremental loads for writing one batch to one draft."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import CancelledError, Future, wait
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.relational import conform_to_schema, with_columns
from tallyhouse.quality import alerts, constraints
from tallyhouse.session import start_in_background
from tallyhouse.sources.feeds import Batch
from tallyhouse.storage.arrangement import StorageLayout
from tallyhouse.storage.store import Draft, Snapshot
from tallyhouse.warehouse import cash, customers, messages, watches
from tallyhouse.warehouse.tables import ALL_TABLES

MESSAGE_LOG = "di_messages"
QUARANTINE = "quarantine"
MARKERS = ("start_marker", "end_marker")

# Version metadata (notes) records the batch's source and the next surrogate key of each growing dimension.
DELIVERY = "delivery"
NEXT_KEY_NAMES = {
    "dim_customer": "next_sk_customer_id",
    "dim_account": "next_sk_account_id",
}

# Derived table -> (fact table whose step maintains it, function that selects from the fact's new rows).
_DERIVED_TABLES = {
    "latest_balances": ("fact_cash_balances", cash.closing_balances),
    "open_watches": ("fact_watches", watches.openings_and_closings),
}


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    ``strict`` fails the batch on a constraint violation instead of only reporting it.
    ``on_written`` is called with the batch number and step name after every write.
    ``on_loaded`` is called with the snapshot after each batch, in order, while later batches are still being written.
    The other three options select between interpretations of the business rules; see ``cash``, ``holdings`` and
    ``market`` in ``tallyhouse.warehouse``.
    """

    strict: bool = False
    on_written: Callable[[int, str], None] | None = None
    balance_per_version: bool = True
    holdings_priced_by: str = "trade_id"
    earnings_by: str = "sk_company_id"
    on_loaded: Callable[[Snapshot], object] | None = None


class BatchLoad:
    """Base class for loads. A load is a set of steps, each a method that returns the DataFrame to write.

    A step writes to the table of the same name, the message log or the quarantine table. Each runs once,
    in its own thread, and blocks only on the tables it depends on, so the cluster processes independent
    tables concurrently. If ``only`` is given, just those steps and their dependencies run.
    """

    TABLE_STEPS: tuple[str, ...]
    MESSAGE_STEPS: tuple[str, ...] = (
        "customer_alerts",
        "trade_alerts",
        "earnings_alerts",
        "prospect_counts",
    )
    QUARANTINE_STEPS: tuple[str, ...] = ("unreadable_records",)

    def __init__(
        self,
        batch: Batch,
        draft: Draft,
        options: LoadOptions,
        previous: BatchLoad | None = None,
        only: Collection[str] | None = None,
    ):
        self.batch = batch
        self.feed = batch.feed
        self.draft = draft
        self.options = options
        self.spark = draft.store.spark
        all_steps = (
            *MARKERS,
            *self.TABLE_STEPS,
            *self.MESSAGE_STEPS,
            *self.QUARANTINE_STEPS,
            "load_checks",
        )
        self.steps = tuple(step for step in all_steps if only is None or step in only)
        self._previous = previous
        self._started: dict[str, Future[DataFrame]] = {}
        self._starting = Lock()
        self._observed: dict[str, Observation] = {}
        self._failure: Exception | None = None
        draft.note(DELIVERY, batch.delivery())

    def write_all(self) -> None:
        """Write the start marker, all other steps and then the end marker. The caller commits the draft."""
        wait([self._start(step) for step in self.steps if step != "end_marker"])
        if self._failure:
            raise self._failure
        if self.options.strict:
            constraints.enforce_constraints(self.written("load_checks"))
        if "end_marker" in self.steps:
            self.written("end_marker")

    def written(self, step: str) -> DataFrame:
        """Wait for a step of this batch, starting it if needed, and return the rows it wrote."""
        return self._start(step).result()

    def after(self, *table_names: str) -> Snapshot:
        """Return the warehouse snapshot once this batch has been applied to the given tables."""
        futures = [
            future
            for table_name in table_names
            for future in self._writes_to(table_name)
        ]
        for future in futures:
            future.result()
        return self.draft

    def before(self, table_name: str) -> Snapshot:
        """Return the pre-batch snapshot once all earlier batches have been applied to the table."""
        return self._previous.after(table_name) if self._previous else self.draft.base

    def first_stored(self, table_name: str) -> Snapshot:
        """Return a snapshot as soon as the table exists. It may not include the latest batches."""
        return (
            self._previous.first_stored(table_name)
            if self._previous
            else self.draft.base
        )

    def tables(self, *table_names: str) -> list[DataFrame]:
        """Read the given tables in full once this batch has been applied to them."""
        return list(map(self.after(*table_names).read, table_names))

    def arrangement(self, table_name: str) -> StorageLayout:
        """Return the storage layout to use if this batch creates the table."""
        return ALL_TABLES[table_name].arrangement

    def customer_rows(self, versions_df: DataFrame) -> DataFrame:
        return customers.enrich_customers(
            versions_df, *self.tables("tax_rate"), self.feed("prospects")
        )

    def start_marker(self) -> DataFrame:
        return messages.build_batch_marker(self.spark, "start")

    def end_marker(self) -> DataFrame:
        return messages.build_batch_marker(self.spark, "end")

    def trade_alerts(self) -> DataFrame:
        return messages.build_alert_messages(
            "DimTrade", alerts.generate_stored_trade_alerts(self.written("dim_trade"))
        )

    def earnings_alerts(self) -> DataFrame:
        alerts_df = alerts.generate_alerts(
            self.written("fact_market_history"), alerts.QUOTE_ALERTS
        )
        return messages.build_alert_messages("FactMarketHistory", alerts_df)

    def unreadable_records(self) -> DataFrame:
        return self.batch.unreadable()

    def load_checks(self) -> DataFrame:
        """Report missing required values, failed lookups and duplicate dimension keys in this batch's rows.

        The first two are collected as observed metrics during the writes, so only the keys are read again.
        """
        written_dfs = {name: self.written(name) for name in self.TABLE_STEPS}
        key_checks_df = constraints.check_unique_keys(
            {name: df for name, df in written_dfs.items() if name.startswith("dim_")}
        )
        return key_checks_df.unionByName(
            constraints.report_observed_violations(self.spark, self._observed)
        )

    def _writes_to(self, table_name: str) -> list[Future[DataFrame]]:
        """Start the writes to a table by this load and earlier loads in the same run, and return their futures."""
        previous_writes = (
            self._previous._writes_to(table_name) if self._previous else []
        )
        step = (
            _DERIVED_TABLES[table_name][0]
            if table_name in _DERIVED_TABLES
            else table_name
        )
        return (
            [*previous_writes, self._start(step)]
            if step in self.TABLE_STEPS
            else previous_writes
        )

    def _start(self, step: str) -> Future[DataFrame]:
        with self._starting:
            if step not in self._started:
                self._started[step] = start_in_background(
                    self.spark, partial(self._run, step)
                )
            return self._started[step]

    def _run(self, step: str) -> DataFrame:
        """Run a step and write its output. Once any step has failed, no other step starts writing."""
        try:
            self.spark.sparkContext.setJobDescription(
                f"batch {self.batch.number}: {step}"
            )
            target_table, *derived_tables = output_tables = self._tables_of(step)
            layout_futures = {
                table: start_in_background(self.spark, partial(self.arrangement, table))
                for table in output_tables
            }
            df = getattr(self, step)()
            if step != "start_marker" and "start_marker" in self.steps:
                self.written("start_marker")
            if self._failure:
                raise CancelledError(step)
            written_df = self._write(
                target_table, df, layout_futures[target_table].result()
            )
            for table in derived_tables:
                self._write(
                    table,
                    _DERIVED_TABLES[table][1](written_df),
                    layout_futures[table].result(),
                )
            if self.options.on_written:
                self.options.on_written(self.batch.number, step)
            return written_df
        except Exception as error:
            self._failure = self._failure or error
            raise

    def _tables_of(self, step: str) -> list[str]:
        """Return a step's target table, followed by the derived tables it maintains."""
        if step in (*self.MESSAGE_STEPS, *MARKERS):
            return [MESSAGE_LOG]
        if step in self.QUARANTINE_STEPS:
            return [QUARANTINE]
        return [
            step,
            *(
                table
                for table, (fact_table, _) in _DERIVED_TABLES.items()
                if fact_table == step
            ),
        ]

    def _write(
        self, table_name: str, df: DataFrame, layout: StorageLayout
    ) -> DataFrame:
        table = ALL_TABLES[table_name]
        observation = Observation()
        metric_exprs = []
        if table_name in self.TABLE_STEPS and "load_checks" in self.steps:
            self._observed[table_name] = observation
            metric_exprs.append(
                constraints.violation_counts_expr(constraints.CONSTRAINTS[table_name])
            )
        if table_name in NEXT_KEY_NAMES:
            metric_exprs.append(f"max({table.key[0]}) + 1 AS next_key")

        def observe_metrics(output_df: DataFrame) -> DataFrame:
            return (
                output_df.observe(observation, *map(F.expr, metric_exprs))
                if metric_exprs
                else output_df
            )

        if "batch_no" not in df.columns:
            df = with_columns(df, batch_no=str(self.batch.number))
        df = conform_to_schema(df, table.stored)
        if not table.upserted:
            return self.draft.append(table_name, df, layout, observe_metrics)
        written_df = self.draft.upsert(
            table_name, df, table.key, table.remove_where, layout, observe_metrics
        )
        if table_name in NEXT_KEY_NAMES and (next_key := observation.get["next_key"]):
            self.draft.note(NEXT_KEY_NAMES[table_name], next_key)
        return written_df
