"""The load job: from a folder with `caregivers.csv` and `carelogs.csv` to the stored tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from caretally.loading.common import create_tables, for_each_table
from caretally.loading.database_job import insert_offers
from caretally.loading.offers import (
    REFUSED,
    IdLookup,
    LoadBatch,
    LoadReceipt,
    prepare_batches,
)
from caretally.loading.strict import load_batches
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules
from caretally.schema import CAREGIVERS, TABLES, Table
from caretally.session import JOB_ERRORS, describe_error
from caretally.sources.csv_files import read_csv, read_csv_inputs
from caretally.sources.database import Database
from caretally.sources.store import Store
from caretally.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Summary of a run: a receipt and final row count per table, stage durations, and any failure reason."""

    receipts: list[LoadReceipt] = field(default_factory=list)
    rows_stored: dict[str, int] = field(default_factory=dict)
    stage_seconds: dict[str, float] = field(default_factory=dict)
    failure: str | None = None

    @property
    def seconds(self) -> float:
        return sum(self.stage_seconds.values())

    @property
    def rows_per_second(self) -> float:
        return sum(receipt.rows_offered for receipt in self.receipts) / self.seconds

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        start_time = time.perf_counter()
        try:
            yield
        finally:
            self.stage_seconds[name] = time.perf_counter() - start_time

    def __str__(self) -> str:
        lines = [
            f"{receipt.table_name}: {receipt.outcome}; {receipt.rows_read:,} read, {receipt.rows_dropped:,} dropped, "
            f"{receipt.rows_offered:,} offered, {receipt.rows_inserted:,} inserted, "
            f"{self.rows_stored[receipt.table_name]:,} stored"
            for receipt in self.receipts
        ]
        lines += [
            f"{name}: {seconds:.2f} s" for name, seconds in self.stage_seconds.items()
        ]
        lines.append(f"total: {self.seconds:.2f} s, {self.rows_per_second:,.0f} rows/s")
        lines.append(f"FAILED: {self.failure}" if self.failure else "succeeded")
        return "\n".join(lines)


def read_inputs(spark: SparkSession, input_folder: str) -> dict[Table, DataFrame]:
    """Read both inputs as raw string records. Each input is `<table>.csv`, either a file or a folder of files."""
    return for_each_table(
        spark, lambda table: read_csv(spark, _input_path(input_folder, table), table)
    )


def run_load(
    spark: SparkSession,
    input_folder: str,
    target: str | Database,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunReport:
    """Read and clean both inputs, then load caregivers and visits, each atomically.

    `target` is a store path or a database; its tables are created if they do not exist. A missing or
    malformed input fails the run before the target is modified. The load is idempotent. Bad data does
    not raise an exception; check the report's `failure` instead.
    """
    return run_loads(spark, [input_folder], target, rules)[0]


@scratch_scope()
def run_loads(
    spark: SparkSession,
    input_folders: Sequence[str],
    target: str | Database,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[RunReport]:
    """Load each folder in order, as `run_load` does. A failed run does not stop later runs.

    Reading and cleaning do not depend on the store, so they are done for all folders at once. That time
    is allocated to the runs in proportion to their record counts, so their durations sum to the total.
    """
    shared_report = RunReport()
    with shared_report.stage("read"):
        paths = {
            table: [_input_path(folder, table) for folder in input_folders]
            for table in TABLES
        }
        inputs = for_each_table(
            spark, lambda table: read_csv_inputs(spark, paths[table], table)
        )
    with shared_report.stage("clean"):
        caregiver_lookup = IdLookup(CAREGIVERS)
        batches = for_each_table(
            spark,
            lambda table: prepare_batches(
                inputs[table].records,
                table,
                ["position"],
                "input",
                rules,
                caregiver_lookup,
            ),
        )
    runs = [
        {table: batches[table].get(i, LoadBatch(table)) for table in TABLES}
        for i in range(len(input_folders))
    ]
    # Add one so that a run with no records is still allocated some of the shared time.
    weights = [1 + sum(batch.rows_read for batch in run.values()) for run in runs]
    destination = _LoadTarget(
        target if isinstance(target, Database) else Store(spark, target)
    )
    reports = []
    for i, folder in enumerate(input_folders):
        read_errors = [
            result.problems[i] for result in inputs.values() if i in result.problems
        ]
        run_seconds = {
            stage: seconds * weights[i] / sum(weights)
            for stage, seconds in shared_report.stage_seconds.items()
        }
        report = RunReport(
            stage_seconds=run_seconds, failure="; ".join(read_errors) or None
        )
        try:
            if not read_errors:
                destination.load(runs[i], report)
        except JOB_ERRORS as error:
            log.exception("Load of %s stopped", folder)
            report.failure = describe_error(error)
        log.info("Load of %s\n%s", folder, report)
        reports.append(report)
    return reports


def _input_path(input_folder: str, table: Table) -> str:
    return f"{input_folder}/{table.name}.csv"


@dataclass
class _LoadTarget:
    """The target of a series of runs. Row counts are queried once, then incremented by each run's inserts."""

    target: Store | Database
    sizes: dict[Table, int] = field(default_factory=dict)

    def load(self, batches: Mapping[Table, LoadBatch], report: RunReport) -> None:
        target = self.target
        is_database = isinstance(self.target, Database)
        with report.stage("create tables"):
            target.create_tables() if is_database else create_tables(target)
            self.sizes = self.sizes or for_each_table(
                target.spark, lambda table: target.count(table.name)
            )
        receipts = (
            insert_offers(target, batches)
            if is_database
            else load_batches(target, batches)
        )
        for table in TABLES:
            with report.stage(f"load {table.name}"):
                receipt = next(receipts)
            self.sizes[table] += receipt.rows_inserted
            report.receipts.append(receipt)
            report.rows_stored[table.name] = self.sizes[table]
            if receipt.outcome == REFUSED:
                report.failure = f"{table.name}: {receipt.cause}"
