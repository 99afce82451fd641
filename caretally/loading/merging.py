"""Upsert and delete rows by key, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caretally.sources.store import Transaction
from caretally.workspace import materialize, scratch_scope

DELETE_FLAG = "_removed"
"""Name of the boolean column that marks a change as a delete rather than an upsert."""

NUM_KEY_BUCKETS = 32


def partition_by_week(column: str) -> str:
    """Return a weekly partition expression, for tables whose changes cluster in time."""
    return f"trunc(CAST({column} AS DATE), 'week')"


def partition_by_bucket(column: str, num_buckets: int = NUM_KEY_BUCKETS) -> str:
    """Return a hash bucket partition expression, for tables that can only be partitioned by key."""
    return f"pmod(xxhash64({column}), {num_buckets})"


@scratch_scope()
def merge(transaction: Transaction, name: str, changes: DataFrame) -> None:
    """Upsert rows by the table's key, given at most one upsert per key; see `DELETE_FLAG` for deletes.

    Only the partitions that the changes belong to are read and rewritten. If a row moves to another
    partition, the changes must therefore also include a delete for its old version.
    """
    is_upsert = (
        ~col(DELETE_FLAG).eqNullSafe(True)
        if DELETE_FLAG in changes.columns
        else lit(True)
    )
    table = transaction.table(name)
    if not table.folders:
        transaction.append(name, changes.filter(is_upsert))
        return
    changes = materialize(changes, f"{name}-changes")
    if partitions := transaction.partitions_of(name, changes):
        unchanged = transaction.read(name, partitions).join(
            changes.select(*table.key), table.key, "left_anti"
        )
        transaction.replace(
            name,
            unchanged.union(changes.filter(is_upsert).select(*unchanged.columns)),
            partitions,
        )


def build_change_set(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build changes that delete the `old` rows and upsert the `new` ones. `old` needs only key and partition columns."""
    return new.unionByName(
        old.withColumn(DELETE_FLAG, lit(True)), allowMissingColumns=True
    )
