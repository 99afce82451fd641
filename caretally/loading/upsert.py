"""Upsert visits to apply late clock-outs and corrections, which an insert-only load would skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from caretally.functions.visits import START
from caretally.loading.common import archive_table_name, create_tables
from caretally.loading.merging import partition_by_week, merge, build_change_set
from caretally.loading.quarantine import reject_orphans, screen, set_aside, usable
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules
from caretally.operators.keys import filter_new_keys, filter_to_batch_keys
from caretally.schema import CAREGIVERS, CARELOGS, EXPORT_ORDER
from caretally.sources.store import Store, Transaction
from caretally.workspace import materialize, scratch_scope, run_concurrently

SOURCE_COLUMNS = ("source_export", "source_row_no")


@scratch_scope()
def upsert_visits(
    store: Store, records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Upsert exported visits into the store: each visit's latest valid record replaces its whole row.

    Adds the lineage columns `source_export` and `source_row_no` to the table. Only a later record can
    replace a row, so the upsert is idempotent and exports can be merged in any order. An unpartitioned
    table is partitioned by week on the first run; later runs rewrite only the affected partitions.
    Invalid records are quarantined in the same commit. Archived visits are not updated.
    """
    create_tables(store)

    def upsert(transaction: Transaction) -> None:
        validated = reject_orphans(
            screen(records, CARELOGS, rules), transaction.read(CAREGIVERS.name)
        )
        transaction.set_schema(
            CARELOGS.name,
            f"{CARELOGS.schema}, source_export date, source_row_no bigint",
        )
        transaction.divide(CARELOGS.name, partition_by_week(START))
        run_concurrently(
            store.spark,
            lambda: merge(
                transaction,
                CARELOGS.name,
                _build_upsert_changes(transaction, usable(validated)),
            ),
            lambda: set_aside(transaction, validated, CARELOGS, EXPORT_ORDER),
        )

    store.transact(upsert)


def _build_upsert_changes(transaction: Transaction, visits: DataFrame) -> DataFrame:
    """Build the change set, selecting the records to upsert using only their keys and source positions."""
    key = CARELOGS.key
    visits = visits.withColumnsRenamed(dict(zip(EXPORT_ORDER, SOURCE_COLUMNS)))
    latest = visits.groupBy(key).agg(F.max(struct(*SOURCE_COLUMNS)).alias("latest"))
    if archive_table_name(CARELOGS) in transaction.base.tables:
        latest = filter_new_keys(
            latest, transaction.read(archive_table_name(CARELOGS)), key
        )
    existing = filter_to_batch_keys(
        transaction.read(CARELOGS.name), latest, [key]
    ).select(key, "agency_id", START, *SOURCE_COLUMNS)
    # Rows without lineage have null source columns, which sort before any source position.
    newer = materialize(
        latest.join(existing, key, "left").filter(
            col("latest") > struct(*SOURCE_COLUMNS)
        ),
        "newer-visits",
    )
    upserts = visits.join(newer.select("latest.*"), list(SOURCE_COLUMNS), "left_semi")
    return build_change_set(
        newer.filter(col(START).isNotNull()).drop("latest"), upserts
    )
