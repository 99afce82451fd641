"""The standard load: atomically insert the rows whose key is new.

Constraints are checked in the same order as in SQL's INSERT ... ON CONFLICT DO NOTHING. Every cleaned
row, including duplicates, must satisfy the column constraints. Only the rows to be inserted must satisfy
the unique constraint (profiles) or foreign key (visits) on caregiver_id.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from caretally.loading.common import commit_insert, create_tables, for_each_table
from caretally.loading.offers import (
    LOADED,
    REFUSED,
    SKIPPED,
    IdLookup,
    LoadBatch,
    LoadReceipt,
    prepare_batches,
)
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules
from caretally.operators.integrity import (
    describe_key_violation,
    is_key_violation,
    with_stored_flag,
)
from caretally.operators.rows import create_small_df
from caretally.schema import CAREGIVERS, EXPORT_ORDER, TABLES, Table
from caretally.sources.store import Snapshot, Store, WriteConflictError
from caretally.workspace import scratch_scope

log = logging.getLogger(__name__)


class PendingLoad:
    """A batch that has been validated against the store. Its rows are not visible to readers until `commit`.

    With a `label`, the receipt is committed with the rows as a checkpoint, so a restart knows what was processed.
    With `skip`, only a receipt is produced, as for visits whose caregivers batch was rejected.
    """

    def __init__(
        self,
        store: Store,
        batch: LoadBatch,
        label: str | None = None,
        skip: bool = False,
    ):
        self.store = store
        self.offer = batch
        self.label = label
        self.skip = skip
        self._check()

    def commit(self) -> LoadReceipt:
        """Commit the new rows, or none if the batch is rejected, and return the receipt."""
        while not self._try_commit():
            self._check()
        if self.receipt.cause:
            log.warning(
                "%s refused: %s",
                self.label or self.offer.table.name,
                self.receipt.cause,
            )
        return self.receipt

    def _check(self) -> None:
        self._transaction, self._new_rows = self.store.begin(), None
        if self.skip:
            self.receipt = self.offer.receipt(SKIPPED)
        elif self.offer.objection:
            self.receipt = self.offer.receipt(REFUSED, cause=self.offer.objection)
        elif self.offer.rows_read == self.offer.rows_dropped:
            self.receipt = self.offer.receipt(LOADED)
        else:
            self.receipt = self._write_if_keys_hold(self.offer.table)

    def _write_if_keys_hold(self, table: Table) -> LoadReceipt:
        existing_keys, existing_caregiver_ids = self.offer.stored.find(
            self._transaction
        )
        new_rows = self.offer.first_rows(except_keys=existing_keys)
        row_count, error = _check_key_constraints(
            new_rows, table, existing_caregiver_ids
        )
        if error:
            return self.offer.receipt(REFUSED, cause=error)
        if row_count:
            self._new_rows = self._transaction.append(table.name, new_rows)
        return self.offer.receipt(LOADED, row_count)

    def _try_commit(self) -> bool:
        existing_receipt = self.store.snapshot().marks.get(self.label)
        if existing_receipt:
            self._transaction.abandon()
            self.receipt = LoadReceipt(**existing_receipt)
            return True
        if self.label:
            self._transaction.mark(self.label, asdict(self.receipt))
        if self._new_rows is not None:
            return commit_insert(self._transaction, self.offer.table, self._new_rows)
        with suppress(WriteConflictError):
            self._transaction.commit()
            return True
        return False


def _check_key_constraints(
    new_rows: DataFrame, table: Table, existing_ids: DataFrame
) -> tuple[int, str | None]:
    """Return the new row count and a description of any unique or foreign key violations."""
    is_violation = is_key_violation(table)
    caregiver_counts = new_rows.groupBy("caregiver_id").agg(count("*").alias("claims"))
    totals = with_stored_flag(caregiver_counts, existing_ids).agg(
        zeroifnull(F.sum("claims")),
        F.sum(when(is_violation, col("claims"))),
        F.min(when(is_violation, col("caregiver_id"))),
    )
    row_count, violation_count, example_id = totals.first()
    return row_count, (
        f"{violation_count} new row(s) {describe_key_violation(table)}, such as {example_id!r}"
        if violation_count
        else None
    )


def load_batches(
    store: Store, batches: Mapping[Table, LoadBatch]
) -> Iterator[LoadReceipt]:
    """Load caregivers, then visits. Caregivers are not rolled back if the visits are rejected."""
    parent_rejected = False
    for table in TABLES:
        receipt = PendingLoad(store, batches[table], skip=parent_rejected).commit()
        parent_rejected = receipt.outcome == REFUSED
        yield receipt


@scratch_scope()
def load_exports(
    store: Store,
    exports: Mapping[Table, DataFrame],
    rules: CleaningRules = DEFAULT_RULES,
) -> list[LoadReceipt]:
    """Load all unprocessed exports, oldest first. A rejected export does not block later ones."""
    return [load.commit() for load in iter_pending_loads(store, exports, rules)]


def iter_pending_loads(
    store: Store,
    exports: Mapping[Table, DataFrame],
    rules: CleaningRules = DEFAULT_RULES,
) -> Iterator[PendingLoad]:
    """Yield the pending loads for a series of exports, in order. Commit each before advancing the iterator.

    Progress is checkpointed in the store, so a restart does not reread processed exports, including rejected ones.
    """
    create_tables(store)
    caregiver_lookup = IdLookup(CAREGIVERS)

    def prepare_unprocessed(table: Table) -> dict[date, LoadBatch]:
        processed_dates = list(get_processed_exports(store.snapshot(), table))
        records = exports[table].filter(~col("export_date").isin(processed_dates))
        return prepare_batches(
            records, table, EXPORT_ORDER, "export_date", rules, caregiver_lookup
        )

    batches = for_each_table(store.spark, prepare_unprocessed, only=exports)
    for day in sorted({day for by_day in batches.values() for day in by_day}):
        for table, by_day in batches.items():
            snapshot = store.snapshot()
            if day not in get_processed_exports(snapshot, table):
                parent_receipt = (
                    get_processed_exports(snapshot, table.parent).get(day)
                    if table.parent
                    else None
                )
                skip = parent_receipt is not None and parent_receipt.outcome == REFUSED
                yield PendingLoad(
                    store,
                    by_day.get(day, LoadBatch(table)),
                    export_label(table, day),
                    skip,
                )


def export_label(table: Table, day: date) -> str:
    return f"export/{table.name}/{day.isoformat()}"


def get_processed_exports(snapshot: Snapshot, table: Table) -> dict[date, LoadReceipt]:
    """Return the receipts of a table's loaded, rejected and skipped exports, keyed by export date."""
    prefix = f"export/{table.name}/"
    return {
        date.fromisoformat(label.removeprefix(prefix)): LoadReceipt(**receipt)
        for label, receipt in snapshot.marks.items()
        if label.startswith(prefix)
    }


def read_export_receipts(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of every processed export per table, with the cause of each rejection."""
    result_schema = (
        "rows_read bigint, rows_dropped bigint, outcome string, rows_inserted bigint"
    )
    rows = [
        (day, *astuple(receipt))
        for table in TABLES
        for day, receipt in get_processed_exports(snapshot, table).items()
    ]
    return create_small_df(
        snapshot.spark,
        sorted(rows),
        f"export_date date, table_name string, {result_schema}, cause string",
    )
