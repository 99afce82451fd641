"""Table maintenance: partition by agency, archive old visits and compact small files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from caretally.functions.visits import START, starts_before, visit_day
from caretally.loading.common import archive_table_name
from caretally.loading.merging import partition_by_week
from caretally.schema import CARELOGS, Table
from caretally.sources.store import Store, Transaction
from caretally.workspace import map_concurrently

RETENTION_DAYS = 90


def write_by_agency(store: Store, rows: Mapping[Table, DataFrame]) -> None:
    """Create and populate tables partitioned by agency. Later loads preserve this partitioning.

    A single agency can then be read with `Snapshot.read_partition` and overwritten with `reload_agency`.
    """

    def write_tables(transaction: Transaction) -> None:
        for table in rows:
            if table.name in transaction.base.tables:
                raise ValueError(f"The store already has a table {table.name}.")
            transaction.create(
                table.name, table.schema, [table.key], partition_by="agency_id"
            )
        map_concurrently(
            store.spark,
            lambda table: transaction.replace(table.name, rows[table]),
            rows,
        )

    store.transact(write_tables)


def reload_agency(
    store: Store, agency_id: str, rows: Mapping[Table, DataFrame]
) -> None:
    """Atomically overwrite one agency's partition in the given tables, leaving other agencies' files untouched."""

    def overwrite_partitions(transaction: Transaction) -> None:
        map_concurrently(
            store.spark,
            lambda table: transaction.replace_partition(
                table.name, agency_id, rows[table]
            ),
            rows,
        )

    store.transact(overwrite_partitions)


def archive_old_visits(store: Store, retention_days: int = RETENTION_DAYS) -> None:
    """Move visits that started more than `retention_days` before the latest visit to `carelogs_archive`.

    The archive is partitioned by month. Both tables change in one commit, so an interruption leaves
    every visit in exactly one of them. No data is written if there is nothing to archive. An unpartitioned
    source table is partitioned by week, so that later runs rewrite only the affected weeks.
    """
    archive_name = archive_table_name(CARELOGS)

    def move_to_archive(transaction: Transaction) -> None:
        visits = transaction.read(CARELOGS.name)
        transaction.create(
            archive_name,
            visits.schema.toDDL(),
            partition_by=f"trunc(CAST({START} AS DATE), 'month')",
        )
        first_day, cutoff = visits.agg(
            F.min(visit_day()), date_sub(F.max(visit_day()), retention_days)
        ).first()
        if first_day is not None and first_day < cutoff:
            is_expired = starts_before(cutoff)
            transaction.set_schema(archive_name, visits.schema.toDDL())
            transaction.divide(CARELOGS.name, partition_by_week(START))
            partitions = transaction.partitions_of(
                CARELOGS.name,
                transaction.append(archive_name, visits.filter(is_expired)),
            )
            transaction.replace(
                CARELOGS.name,
                transaction.read(CARELOGS.name, partitions).filter(~is_expired),
                partitions,
            )

    store.transact(move_to_archive)


def compact_table(store: Store, name: str) -> None:
    """Compact a table into well-sized files to speed up reads."""
    store.transact(
        lambda transaction: transaction.replace(
            name, transaction.read(name).hint("rebalance")
        )
    )
