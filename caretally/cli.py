"""Command-line interface: `python -m caretally --help`. Under spark-submit, run `caretally/__main__.py`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from caretally import plans
from caretally.loading import layout
from caretally.loading.csv_job import RunReport, read_inputs, run_loads
from caretally.loading.extracts import EXTRACTS_TABLE, write_extracts
from caretally.loading.replica import refresh_replica
from caretally.loading.strict import read_export_receipts
from caretally.loading.tolerant import (
    fate_counts,
    load_with_quarantine,
    retry_quarantined,
)
from caretally.loading.uploads import load_uploads
from caretally.loading.upsert import upsert_visits
from caretally.operators.cleaning import CleaningRules
from caretally.reports.publishing import (
    STANDARD_REPORTS,
    load_and_publish,
    publish_reports,
)
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.session import get_session
from caretally.sources.csv_files import FILE_ORDER, UnreadableInputError
from caretally.sources.database import Database, DatabaseConfigError
from caretally.sources.store import TableNotFoundError, Store
from caretally.sources.tables import DataFolder
from caretally.streaming.inbox import run_until_caught_up, read_inbox_stream
from caretally.streaming.loads import load_visits
from caretally.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if arguments.command is None:
        for name, plan in plans.get_catalog().items():
            print(f"{name:34}{plan.__doc__.splitlines()[0]}")
        return 0
    try:
        return arguments.command(get_session(arguments.master), arguments) or 0
    except (UnreadableInputError, TableNotFoundError, DatabaseConfigError) as error:
        print(f"FAILED: {error}", file=sys.stderr)
        return 1


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load folders that hold caregivers.csv and carelogs.csv into a store, in the order given."""
    if arguments.quarantine:
        for folder in arguments.input:
            with scratch_scope():
                records = read_inputs(spark, folder)
                outcomes = load_with_quarantine(
                    Store(spark, arguments.store),
                    records,
                    FILE_ORDER,
                    _get_cleaning_rules(arguments),
                )
                fate_counts(outcomes).orderBy("table_name", "fate").show()
        return 0
    return _print_reports(
        run_loads(
            spark, arguments.input, arguments.store, _get_cleaning_rules(arguments)
        )
    )


def _cmd_load_database(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load folders that hold caregivers.csv and carelogs.csv into the relational database, in the order given."""
    return _print_reports(
        run_loads(
            spark, arguments.input, _get_database(spark), _get_cleaning_rules(arguments)
        )
    )


def _cmd_load_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally load the Parquet visit exports added to a folder since the last run."""
    records = read_inbox_stream(spark, arguments.inbox, CARELOGS.export_schema)
    run_until_caught_up(
        load_visits(
            records, Store(spark, arguments.store), _get_cleaning_rules(arguments)
        )
    )


def _cmd_load_uploads(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a data folder's uploaded CSV files into a store and output a load receipt per file."""
    uploads = DataFolder(spark, arguments.data).uploads
    _write_or_show(
        load_uploads(
            Store(spark, arguments.store), uploads, _get_cleaning_rules(arguments)
        ),
        arguments,
    )


def _cmd_upsert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert a data folder's exported visits into a store, applying corrections to existing rows."""
    records = DataFolder(spark, arguments.data).exported(CARELOGS)
    upsert_visits(
        Store(spark, arguments.store), records, _get_cleaning_rules(arguments)
    )


def _cmd_retry(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Retry loading a store's quarantined records."""
    outcomes = retry_quarantined(
        Store(spark, arguments.store), _get_cleaning_rules(arguments)
    )
    fate_counts(outcomes).orderBy("table_name", "fate").show()


def _cmd_receipts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the load outcome of each dated export that a store has processed."""
    _write_or_show(
        read_export_receipts(Store(spark, arguments.store).snapshot()), arguments
    )


def _cmd_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the nine standard reports on a store or on the relational database."""
    if arguments.store:
        snapshot = Store(spark, arguments.store).snapshot()
        tables = [snapshot.read(table.name) for table in (CARELOGS, CAREGIVERS)]
    else:
        tables = [_get_database(spark).fetch(table) for table in (CARELOGS, CAREGIVERS)]
    _write_or_show(STANDARD_REPORTS[arguments.name](*tables), arguments)


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query against a single snapshot of a store's tables."""
    snapshot = Store(spark, arguments.store).snapshot()
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(arguments.query), arguments)


def _cmd_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish all nine standard reports from a single store snapshot, optionally loading exports first."""
    if arguments.exports:
        load_and_publish(
            spark, arguments.exports, arguments.store, arguments.reports
        ).show()
    else:
        publish_reports(
            Store(spark, arguments.store).snapshot(), Store(spark, arguments.reports)
        ).show()


def _cmd_replicate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh a store's replica of the relational database."""
    for name, rows_added in refresh_replica(
        _get_database(spark), Store(spark, arguments.store)
    ).items():
        print(f"{name}: {rows_added:,} added")


def _cmd_extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export each franchisor's caregivers and visits to a folder that the load command accepts."""
    snapshot = Store(spark, arguments.store).snapshot()
    target = Store(spark, arguments.extracts)
    orphan_count = write_extracts(
        snapshot.read(CARELOGS.name), snapshot.read(CAREGIVERS.name), target
    )
    target.read(EXTRACTS_TABLE).show(truncate=False)
    print(f"{orphan_count:,} visit(s) of unknown caregivers set aside")


def _read(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show or export a store table, such as a quarantine table or a published report."""
    _write_or_show(Store(spark, arguments.store).read(arguments.table), arguments)


def _cmd_archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive a store's visits that are older than the retention period."""
    layout.archive_old_visits(Store(spark, arguments.store), arguments.retention_days)


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a store table into appropriately sized files."""
    layout.compact_table(Store(spark, arguments.store), arguments.table)


def _cmd_list_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders that a store no longer references. They can be deleted while no job is running."""
    for folder in Store(spark, arguments.store).unused_folders():
        print(folder)


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a plan on a data folder. Plans that only read the two stored tables also run on a store."""
    _write_or_show(
        plans.get_catalog()[arguments.plan](spark, arguments.data), arguments
    )


def _print_reports(reports: Sequence[RunReport]) -> int:
    print(*reports, sep="\n\n")
    return int(any(report.failure for report in reports))


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _get_database(spark: SparkSession) -> Database:
    return Database.configured(spark) or Database.from_environment(spark)


def _get_cleaning_rules(arguments: argparse.Namespace) -> CleaningRules:
    return CleaningRules(arguments.source_zone, arguments.lenient)


def _build_parser() -> argparse.ArgumentParser:
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="the folder of the stored tables"
    )
    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )
    cleaning_options = argparse.ArgumentParser(add_help=False)
    cleaning_options.add_argument(
        "--source-zone",
        default="UTC",
        help="the time zone of times that are written without one",
    )
    cleaning_options.add_argument(
        "--lenient", action="store_true", help="turn unreadable values into null"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder instead of showing some",
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="caretally", description="Load, check and report on home-care visits."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, store_options, cleaning_options)
    load_parser.add_argument("input", nargs="+")
    load_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of refusing the table",
    )
    add_command("load-database", _cmd_load_database, cleaning_options).add_argument(
        "input", nargs="+"
    )
    add_command(
        "load-stream", _cmd_load_stream, store_options, cleaning_options
    ).add_argument("inbox")
    add_command(
        "load-uploads",
        _cmd_load_uploads,
        data_options,
        store_options,
        cleaning_options,
        output_options,
    )
    add_command("upsert", _cmd_upsert, data_options, store_options, cleaning_options)
    add_command("retry", _cmd_retry, store_options, cleaning_options)
    add_command("receipts", _cmd_receipts, store_options, output_options)
    report_parser = add_command("report", _cmd_report, output_options)
    report_parser.add_argument("name", choices=STANDARD_REPORTS)
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="the folder of the stored tables")
    source_group.add_argument(
        "--database",
        action="store_true",
        help="read the tables of the relational database",
    )
    add_command("sql", _cmd_sql, store_options, output_options).add_argument("query")
    publish_parser = add_command("publish", _cmd_publish, store_options)
    publish_parser.add_argument("reports", help="the folder of the published reports")
    publish_parser.add_argument(
        "--exports",
        help="a folder with caregivers_raw.parquet and carelogs_raw.parquet",
    )
    add_command("replicate", _cmd_replicate, store_options)
    add_command("extract", _cmd_extract, store_options).add_argument(
        "extracts", help="the folder of the extracts"
    )
    add_command("read", _read, store_options, output_options).add_argument("table")
    add_command("archive", _cmd_archive, store_options).add_argument(
        "--retention-days", type=int, default=layout.RETENTION_DAYS
    )
    add_command("compact", _cmd_compact, store_options).add_argument("table")
    add_command("unused", _cmd_list_unused, store_options)
    add_command("run", _cmd_run, data_options, output_options).add_argument(
        "plan", choices=plans.get_catalog(), metavar="plan"
    )
    subparsers.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser
