"""Shared helpers for load jobs: table creation, existing key lookup and optimistic commits."""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.keys import filter_to_batch_keys
from caretally.operators.rows import union_all
from caretally.schema import TABLES, Table
from caretally.sources.store import Store, Transaction, WriteConflictError
from caretally.sources.tables import DataFolder
from caretally.workspace import Result, map_concurrently, create_scratch_folder


def for_each_table(
    spark: SparkSession, job: Callable[[Table], Result], only: Container[Table] = TABLES
) -> dict[Table, Result]:
    """Run a job concurrently for both tables, or those in `only`, and return the results in load order."""
    tables = [table for table in TABLES if table in only]
    return dict(zip(tables, map_concurrently(spark, job, tables)))


def create_tables(store: Store, start_from: DataFolder | None = None) -> None:
    """Create both tables if they do not exist, either empty or seeded with the rows of a data folder."""
    transaction = store.begin()
    for table in TABLES:
        existing = start_from.location(table.name) if start_from else None
        transaction.create(table.name, table.schema, [table.key], adopt=existing)
    transaction.commit()


def create_scratch_store(
    spark: SparkSession, start_from: DataFolder | None = None
) -> Store:
    """Create a store in scratch space, for running a job without modifying the real tables."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    if start_from:
        create_tables(store, start_from)
    return store


def archive_table_name(table: Table) -> str:
    return f"{table.name}_archive"


def read_existing_keys(
    transaction: Transaction, table: Table, with_unique: bool = False
) -> DataFrame:
    """Return the keys that a load must skip, including archived keys so that resent rows are not duplicated.

    `with_unique` adds the table's unique column, if it has one.
    """
    table_names = [
        name
        for name in (table.name, archive_table_name(table))
        if name in transaction.base.tables
    ]
    columns = [table.key, table.unique] if with_unique and table.unique else [table.key]
    return union_all(transaction.read(name).select(*columns) for name in table_names)


def commit_insert(transaction: Transaction, table: Table, inserted: DataFrame) -> bool:
    """Commit the inserted rows, unless a concurrent writer has inserted one of their keys.

    Only rows written since the load began are compared, so loads with disjoint keys commit cheaply.
    Returns False on a key conflict, in which case the load must be revalidated.
    """
    while True:
        try:
            transaction.commit()
            return True
        except WriteConflictError:
            latest = transaction.store.snapshot()
        concurrent_rows = latest.written_since(transaction.base, table.name)
        for column in filter(None, (table.key, table.unique)):
            if not filter_to_batch_keys(concurrent_rows, inserted, [column]).isEmpty():
                transaction.abandon()
                return False
        transaction.base = latest
