"""First stage of a load: clean the records and find duplicate and existing keys.

The cleaned rows are materialized once. All later checks use only their ids, so the full rows are never
shuffled as long as the duplicate and existing keys are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from caretally.loading.common import read_existing_keys
from caretally.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    truncate_to_limits,
    annotate_records,
)
from caretally.operators.keys import filter_to_batch_keys
from caretally.operators.rows import union_all
from caretally.schema import CAREGIVERS, Table
from caretally.sources.store import Snapshot, Transaction
from caretally.workspace import materialize, run_concurrently

LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"


@dataclass(frozen=True)
class LoadReceipt:
    """Result of loading one batch. Visits are skipped if their caregivers were rejected; `cause` explains a rejection."""

    table_name: str
    rows_read: int
    rows_dropped: int
    outcome: str
    rows_inserted: int = 0
    cause: str | None = None

    @property
    def rows_offered(self) -> int:
        return self.rows_read - self.rows_dropped


class IdLookup:
    """Cached lookup of which ids from a series of batches already exist in a table.

    One table scan covers all batches and id columns. Later lookups read only the rows appended since that scan.
    """

    def __init__(self, table: Table):
        self._table = table
        self._offered: list[DataFrame] = []
        self._scanned: Snapshot | None = None
        self._found: DataFrame | None = None
        self._lock = Lock()

    def add(self, batch_ids: DataFrame) -> None:
        """Register more ids to look up. Each column is matched against the table column of the same name."""
        with self._lock:
            self._offered.append(self._one_id_per_row(batch_ids))
            self._scanned = None

    def find(self, transaction: Transaction, column: str) -> DataFrame:
        """Return existing values of an id column, including every registered id that is in the table."""
        snapshot = transaction.base
        with self._lock:
            if not self._only_grew(transaction):
                existing_keys = read_existing_keys(
                    transaction, self._table, with_unique=True
                )
                self._scanned, self._found = snapshot, self._offered_among(
                    self._one_id_per_row(existing_keys)
                )
            matched_ids = self._found.filter(
                col("place") == self._place(column)
            ).select(col("id").alias(column))
            return matched_ids.union(
                snapshot.written_since(self._scanned, self._table.name).select(column)
            )

    def _only_grew(self, transaction: Transaction) -> bool:
        name = self._table.name
        return self._scanned is not None and {*self._scanned.table(name).folders} <= {
            *transaction.table(name).folders
        }

    def _offered_among(self, existing_ids: DataFrame) -> DataFrame:
        matched_ids = filter_to_batch_keys(
            existing_ids, union_all(self._offered).distinct(), existing_ids.columns
        )
        if not self._table.unique:
            return materialize(matched_ids, "known")
        # Each batch looks up one id column at a time, so partition by column index.
        return materialize(
            matched_ids.hint("rebalance", "place"), "known", partition_by="place"
        )

    def _one_id_per_row(self, df: DataFrame) -> DataFrame:
        """Unpivot the id columns into (`id`, `place`) rows, where `place` is the column's index in the table."""
        exprs = [expr for name in df.columns for expr in (col(name), self._place(name))]
        # Skip stack() for a single column so that `place` stays a literal, which Spark keeps out of the shuffle.
        ids = (
            df.select(stack(lit(len(df.columns)), *exprs))
            if len(df.columns) > 1
            else df.select(*exprs)
        )
        return ids.toDF("id", "place")

    def _place(self, column: str) -> Column:
        return lit(self._table.columns.index(column))


class StoredIds:
    """Lookup of which keys and caregiver_ids from a series of batches already exist in the store.

    Profiles and visits both reference caregivers. Sharing the `caregivers` lookup lets one scan serve both.
    """

    def __init__(
        self, table: Table, batch_rows: DataFrame, caregivers: IdLookup | None = None
    ):
        self._key = table.key
        self._caregivers = caregivers or IdLookup(CAREGIVERS)
        if table == CAREGIVERS:
            self._own = self._caregivers
            self._own.add(batch_rows.select(table.key, "caregiver_id"))
        else:
            self._own = IdLookup(table)
            self._own.add(batch_rows.select(table.key))
            self._caregivers.add(batch_rows.select("caregiver_id"))

    def find(self, transaction: Transaction) -> list[DataFrame]:
        """Return existing keys and existing caregiver_ids. Both are distinct and include every match for the batches."""
        return run_concurrently(
            transaction.store.spark,
            lambda: self._own.find(transaction, self._key),
            lambda: self._caregivers.find(transaction, "caregiver_id"),
        )


@dataclass(frozen=True)
class LoadBatch:
    """One input batch for a table: its row counts and any rows that passed cleaning (`survivors`).

    `repeated` holds the `position` of the first cleaned row for each duplicate key. A batch with a
    validation error (`objection`) is rejected regardless of its keys, so it carries no DataFrames.
    """

    table: Table
    rows_read: int = 0
    rows_dropped: int = 0
    rows_invalid: int = 0
    example_violation: str | None = None
    survivors: DataFrame | None = None
    repeated: DataFrame | None = None
    stored: StoredIds | None = None

    def first_rows(self, except_keys: DataFrame | None = None) -> DataFrame:
        """Deduplicate the cleaned rows, keeping the first per key and excluding any keys in `except_keys`."""
        exclusions = (
            self.repeated
            if except_keys is None
            else self.repeated.unionByName(except_keys, True)
        )
        is_excluded = (col(self.table.key) == col("barred_key")) & ~col(
            "position"
        ).eqNullSafe(col("exempt"))
        return self.survivors.join(
            exclusions.toDF("barred_key", "exempt"), is_excluded, "left_anti"
        )

    @property
    def objection(self) -> str | None:
        """The validation error that rejects this batch regardless of the table's contents, if any."""
        if not self.rows_invalid:
            return None
        return f"{self.rows_invalid} row(s) do not fit their columns, such as {self.example_violation}"

    def receipt(
        self, outcome: str, rows_inserted: int = 0, cause: str | None = None
    ) -> LoadReceipt:
        return LoadReceipt(
            self.table.name,
            self.rows_read,
            self.rows_dropped,
            outcome,
            rows_inserted,
            cause,
        )


def prepare_batch(
    records: DataFrame,
    table: Table,
    order_by: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadBatch:
    """Clean a single batch. Deduplication keeps the first cleaned record per key, ordered by `order_by`."""
    return prepare_batches(
        records.withColumn("input", lit(0)), table, order_by, "input", rules
    ).get(0, LoadBatch(table))


def prepare_batches(
    records: DataFrame,
    table: Table,
    order_by: Sequence[str],
    batch_col: str,
    rules: CleaningRules = DEFAULT_RULES,
    caregivers: IdLookup | None = None,
) -> dict[Any, LoadBatch]:
    """Clean multiple batches in one pass. `batch_col` identifies each batch by a number or a date.

    Calls for both tables can share one `caregivers` lookup.
    """
    validated = validate_batches(records, table, order_by, batch_col, rules)
    batches = {
        batch_id: LoadBatch(table, *counts)
        for batch_id, *counts in validated.groupBy(batch_col)
        .agg(*batch_count_aggregates())
        .collect()
    }
    valid_batch_ids = [
        batch_id for batch_id, batch in batches.items() if not batch.objection
    ]
    cleaned = validated.filter(col("survives") & col(batch_col).isin(valid_batch_ids))
    key_counts = cleaned.groupBy(batch_col, table.key).agg(
        F.min("position").alias("position"), count("*").alias("copies")
    )
    duplicate_keys = materialize(
        key_counts.filter(col("copies") > 1).drop("copies"), "repeated-keys"
    )
    stored_ids = StoredIds(table, cleaned, caregivers)
    for batch_id in valid_batch_ids:
        in_batch = col(batch_col) == batch_id
        batches[batch_id] = replace(
            batches[batch_id],
            survivors=cleaned.filter(in_batch),
            repeated=duplicate_keys.filter(in_batch).drop(batch_col),
            stored=stored_ids,
        )
    return batches


def validate_batches(
    records: DataFrame,
    table: Table,
    order_by: Sequence[str],
    batch_col: str,
    rules: CleaningRules,
) -> DataFrame:
    """Cast all records, add `position`, `survives` and `violation`, and materialize them partitioned by batch.

    Duplicates are validated too, because an invalid duplicate still fails the load.
    """
    position_cols = [name for name in order_by if name != batch_col]
    passes_cleaning = col("dropped").isNull()
    validated = truncate_to_limits(
        annotate_records(records, table, rules), table
    ).select(
        batch_col,
        *table.columns,
        (
            struct(*position_cols) if len(position_cols) > 1 else col(position_cols[0])
        ).alias("position"),
        passes_cleaning.alias("survives"),
        when(
            passes_cleaning,
            F.expr("concat(violations[0].reason, ' in ', violations[0].column_name)"),
        ).alias("violation"),
    )
    return materialize(validated, f"{table.name}-offered", partition_by=batch_col)


def batch_count_aggregates() -> list[Column]:
    """Return the aggregates that summarise the output of `validate_batches`, in `LoadBatch` field order."""
    return [
        count("*").alias("rows_read"),
        count_if(~col("survives")).alias("rows_dropped"),
        count("violation").alias("rows_invalid"),
        F.min("violation").alias("example_violation"),
    ]
