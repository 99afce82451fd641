"""Parquet tables with atomic commits.

A plain Parquet append exposes its files one at a time and cannot be rolled back. Every write therefore
goes to a new directory, and becomes visible only when a small versioned manifest references it:

    <store>/_versions/0000000007/manifest.json
    <store>/carelogs/<write id>/[partition=<name>/]part-*.parquet

Readers see exactly one manifest, and an interrupted job leaves no visible changes. If two writers race for
a version number only one succeeds, provided that the file system renames directories atomically, as HDFS does.
Reading a table is a plain scan of the listed directories. Committed files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from caretally.sources.files import Location, ManagedFolder, to_safe_name

DEFAULT_PARTITION = ""
"""The partition that holds rows written without partitioning."""

MAX_ATTEMPTS = 10

Result = TypeVar("Result")

_PARTITION_COLUMN = "partition"


class WriteConflictError(RuntimeError):
    """A concurrent writer changed state that a transaction depends on."""


class TableNotFoundError(LookupError):
    """The requested table does not exist in the store."""


@dataclass(frozen=True)
class TableState:
    """A table's definition and the data directories of each of its partitions."""

    schema: str
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return self.folders_of(self.partitions)

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        return [
            folder for name in partitions for folder in self.partitions.get(name, [])
        ]


@dataclass(frozen=True)
class Snapshot:
    """A single version of all tables, with the metadata (`marks`) that jobs use to track their progress."""

    spark: SparkSession
    version: int = 0
    tables: Mapping[str, TableState] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        return _read_parquet_folders(
            self.spark, self.table(name).schema, self.table(name).folders
        )

    def read_partition(self, name: str, value: Any) -> DataFrame:
        """Read a single partition without listing or opening the files of any other partition."""
        table = self.table(name)
        return _read_parquet_folders(
            self.spark,
            table.schema,
            table.folders_of([_get_partition_name(self.spark, table, value)]),
        )

    def written_since(self, base_snapshot: Snapshot, name: str) -> DataFrame:
        """Return the rows written or rewritten to a table since `base_snapshot`."""
        current_table = self.table(name)
        base_table = base_snapshot.table(name)
        return _read_parquet_folders(
            self.spark,
            current_table.schema,
            sorted({*current_table.folders} - {*base_table.folders}),
        )

    def table(self, name: str) -> TableState:
        if name not in self.tables:
            raise TableNotFoundError(
                f"The store has no table {name}; it has: {', '.join(sorted(self.tables)) or 'none'}."
            )
        return self.tables[name]


class Store:
    """A directory of tables that supports any number of concurrent readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, path).qualified()
        self._versions = Location(spark, f"{self.path}/_versions")
        self._latest = Snapshot(spark)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. It remains readable and is unaffected by later commits."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        cached = self._latest
        version, step = cached.version, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._latest = latest = (
            cached if version == cached.version else self._load(version)
        )
        return latest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def begin(self) -> Transaction:
        return Transaction(self, self.snapshot())

    def transact(self, operation: Callable[[Transaction], Result]) -> Result:
        """Run `operation` in a transaction and commit it, retrying from the start on a write conflict."""
        for _ in range(MAX_ATTEMPTS):
            transaction = self.begin()
            try:
                result = operation(transaction)
            except Exception:
                transaction.abandon()
                raise
            with suppress(WriteConflictError):
                transaction.commit()
                return result
            transaction.abandon()
        raise WriteConflictError(
            f"Other writers got in the way {MAX_ATTEMPTS} times in a row."
        )

    def unused_folders(self) -> list[str]:
        """List the data directories that the current version does not reference, such as those of earlier versions.

        They are not deleted, because a running job may still be reading them or be about to commit them.
        """
        tables = self.snapshot().tables
        referenced_dirs = {
            folder for table in tables.values() for folder in table.folders
        }
        parent_dirs = {f"{self.path}/{name}" for name in tables}
        parent_dirs |= {
            parent
            for folder in referenced_dirs
            if (parent := folder.rpartition("/")[0]).startswith(f"{self.path}/")
        }
        all_dirs = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in Location(self.spark, parent).children()
            if name[0] != "_"
        }
        return sorted(all_dirs - referenced_dirs - parent_dirs)

    def publish(self, snapshot: Snapshot) -> bool:
        """Publish a snapshot as the current version. Return False if another writer already committed that version."""
        tables = {name: asdict(table) for name, table in snapshot.tables.items()}
        manifest_json = json.dumps(
            {"writer": uuid.uuid4().hex, "tables": tables, "marks": snapshot.marks},
            indent=1,
        )
        staging_dir = self._versions.new_folder("draft-")
        (staging_dir / "manifest.json").create(manifest_json)
        # Renaming onto an existing directory never overwrites its manifest, but may still report
        # success, so read the manifest back to check which writer committed.
        staging_dir.rename(self._versions / f"{snapshot.version:010d}")
        return self._manifest(snapshot.version).read_text() == manifest_json

    def _manifest(self, version: int) -> Location:
        return self._versions / f"{version:010d}/manifest.json"

    def _load(self, version: int) -> Snapshot:
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: TableState(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])


class Transaction:
    """A set of writes to any number of tables that become visible atomically on `commit`."""

    def __init__(self, store: Store, base_snapshot: Snapshot):
        self.store = store
        self.base = base_snapshot
        self._created: dict[str, TableState] = {}
        self._edits: list[tuple[str, Callable[[TableState], TableState]]] = []
        self._marks: dict[str, Any] = {}
        self._used: set[str] = set()
        self._unpublished: list[ManagedFolder] = []

    def create(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        adopt: str | None = None,
    ) -> None:
        """Create a table if it does not exist.

        `partition_by` is a SQL expression, with one directory written per value. `adopt` is the path of
        existing Parquet data to use as the initial contents, which is read in place rather than copied.
        """
        partitions = (
            {DEFAULT_PARTITION: [Location(self.store.spark, adopt).qualified()]}
            if adopt
            else {}
        )
        if name not in self.base.tables:
            self._created[name] = TableState(
                schema, list(key), partition_by, partitions
            )

    def table(self, name: str) -> TableState:
        """Return a table's state with its directories as of the transaction's start, and track it for write conflicts."""
        self._used.add(name)
        base_table = self._created.get(name) or self.base.table(name)
        return replace(
            self._applied_to(self.base)[name], partitions=base_table.partitions
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, as of the start of the transaction."""
        table = self.table(name)
        folders = table.folders if partitions is None else table.folders_of(partitions)
        return _read_parquet_folders(self.store.spark, table.schema, folders)

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the table partitions that may contain the rows of `df`."""
        partition_rows = (
            df.select(to_safe_name(expr(self.table(name).partition_by or "NULL")))
            .distinct()
            .collect()
        )
        return (
            [DEFAULT_PARTITION, *(partition for (partition,) in partition_rows)]
            if partition_rows
            else []
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. Their keys must never have existed in the table."""
        return _read_parquet_folders(
            self.store.spark,
            self.table(name).schema,
            self._swap(name, df, partitions=()),
        )

    def replace(
        self, name: str, df: DataFrame, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Drop the given partitions (all by default), append `df` to its own partitions, and return the new directories."""
        return self._swap(name, df, partitions)

    def replace_partition(self, name: str, value: Any, df: DataFrame) -> None:
        """Overwrite a single partition with `df`, which may be empty, leaving all other partitions unchanged."""
        partition = _get_partition_name(self.store.spark, self.table(name), value)
        if {*self.partitions_of(name, df)} - {partition, DEFAULT_PARTITION}:
            raise ValueError(
                f"Some rows do not belong to partition {value!r} of {name}."
            )
        self.replace(name, df, [partition])

    def divide(self, name: str, partition_by: str) -> None:
        """Set the partition expression for future writes to a table, unless it is already partitioned."""
        self._edits.append(
            (
                name,
                lambda table: replace(
                    table, partition_by=table.partition_by or partition_by
                ),
            )
        )

    def set_schema(self, name: str, schema: str) -> None:
        """Update a table's schema. New columns are null in existing rows."""
        self._edits.append((name, lambda table: replace(table, schema=schema)))

    def mark(self, key: str, value: Any) -> None:
        """Store a small JSON-serializable metadata value atomically with this transaction's writes."""
        self._marks[key] = value

    def commit(self) -> Snapshot:
        """Commit the writes. Concurrent changes conflict only if they affect tables or marks used by this transaction."""
        # Once a manifest might reference these directories, they must never be deleted, even after an error.
        pending_dirs, self._unpublished = self._unpublished, []
        while True:
            latest = self.store.snapshot()
            if not (self._created or self._edits or self._marks):
                return latest
            conflicts = [
                name
                for name in self._used
                if latest.tables.get(name) != self.base.tables.get(name)
            ]
            conflicts += [
                key
                for key in self._marks
                if latest.marks.get(key) != self.base.marks.get(key)
            ]
            if conflicts:
                self._unpublished = pending_dirs
                raise WriteConflictError(
                    f"Another writer changed {', '.join(sorted(conflicts))}."
                )
            marks = {**latest.marks, **self._marks}
            next_snapshot = Snapshot(
                latest.spark, latest.version + 1, self._applied_to(latest), marks
            )
            if self.store.publish(next_snapshot):
                return next_snapshot

    def abandon(self) -> None:
        """Roll back the transaction and delete its uncommitted directories."""
        for folder in self._unpublished:
            folder.remove()
        self._created, self._edits, self._marks, self._unpublished = {}, [], {}, []

    def _applied_to(self, snapshot: Snapshot) -> dict[str, TableState]:
        tables = {**self._created, **snapshot.tables}
        for name, edit in self._edits:
            tables[name] = edit(tables[name])
        return tables

    def _swap(
        self, name: str, df: DataFrame, partitions: Collection[str] | None
    ) -> list[str]:
        new_dirs = self._write(name, df)

        def update_partitions(table: TableState) -> TableState:
            retained = (
                {}
                if partitions is None
                else {
                    p: folders
                    for p, folders in table.partitions.items()
                    if p not in partitions
                }
            )
            return replace(
                table,
                partitions=retained
                | {p: [*retained.get(p, []), folder] for p, folder in new_dirs.items()},
            )

        self._edits.append((name, update_partitions))
        return list(new_dirs.values())

    def _write(self, name: str, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory and return a mapping of partition name to path."""
        table = self.table(name)
        folder = Location(self.store.spark, f"{self.store.path}/{name}").new_folder()
        self._unpublished.append(folder)
        df = df.to(StructType.fromDDL(table.schema))
        if not table.partition_by:
            df.write.parquet(folder.path)
            return {DEFAULT_PARTITION: folder.path}
        # Rebalancing writes one file per small partition and spreads a skewed partition across many tasks.
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, to_safe_name(expr(table.partition_by))
        )
        partitioned_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.path)
        return {
            child.partition("=")[2]: f"{folder.path}/{child}"
            for child in folder.children()
            if "=" in child
        }


def _read_parquet_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        # The filter lets the optimizer detect an empty relation and eliminate joins with it.
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) WHERE false"
        )
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def _get_partition_name(spark: SparkSession, table: TableState, value: Any) -> str:
    if DEFAULT_PARTITION in table.partitions:
        raise ValueError("The table holds rows that were not written by partition.")
    return spark.sql("VALUES 0").select(to_safe_name(lit(value))).first()[0]
