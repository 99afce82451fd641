"""Streaming ingestion of exported records.

A duplicate key may arrive months after the original, so deduplication looks up existing keys in the
stored tables rather than in streaming state, which would have to retain every key indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from caretally.loading.common import create_tables, read_existing_keys
from caretally.loading.merging import NUM_KEY_BUCKETS, partition_by_bucket, merge
from caretally.loading.quarantine import reject_orphans, screen, set_aside, usable
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules, annotate_records
from caretally.operators.keys import (
    filter_new_keys,
    first_per_key,
    latest_per_key,
    filter_to_batch_keys,
)
from caretally.schema import CAREGIVERS, CARELOGS, EXPORT_ORDER
from caretally.sources.store import Store, Transaction
from caretally.streaming.sinks import create_idempotent_writer
from caretally.workspace import materialize, run_concurrently

ROSTER = "roster"
HELD_VISITS = "held_visits"
CAREGIVER_ARRIVALS = "caregiver_arrivals"

RELEASED = "released"
EXPIRED = "expired"
WAITING = "waiting"

_HELD_VISIT_COLUMNS = ["row_no", "carelog_id", "caregiver_id", "export_date"]
_LATEST_EXPORT_MARKER = f"{HELD_VISITS}/latest_export"


def load_visits(
    records: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append the first valid record of each new visit to `carelogs` and quarantine invalid records.

    Exports must arrive complete and in date order. A visit with an unknown caregiver is invalid.
    """
    create_tables(store)

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        validated_df = reject_orphans(batch_df, transaction.read(CAREGIVERS.name))
        deduplicated_df = first_per_key(
            usable(validated_df), [CARELOGS.key], EXPORT_ORDER
        )
        new_visits_df = filter_new_keys(
            deduplicated_df, read_existing_keys(transaction, CARELOGS), CARELOGS.key
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: transaction.append(CARELOGS.name, new_visits_df),
            lambda: set_aside(transaction, validated_df, CARELOGS, EXPORT_ORDER),
        )

    return create_idempotent_writer(
        screen(records, CARELOGS, rules), store, CARELOGS.name, load_batch
    )


def track_roster(
    records: DataFrame,
    store: Store,
    start_from: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    buckets: int = NUM_KEY_BUCKETS,
) -> DataStreamWriter:
    """Upsert each caregiver's latest valid record into `roster`, regardless of arrival order.

    `start_from` is a Parquet table of caregivers used to seed the roster. Each row stores its record's
    export position (`last_export`, `last_row_no`), against which late-arriving records are compared. A new
    roster is partitioned by key into `buckets` buckets, and a batch rewrites only those with changed profiles.
    """
    key = [CAREGIVERS.key]
    schema = f"{CAREGIVERS.schema}, last_export date, last_row_no bigint"
    partition_by = partition_by_bucket(CAREGIVERS.key, buckets)
    store.transact(
        lambda transaction: transaction.create(
            ROSTER, schema, key, partition_by, adopt=start_from
        )
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        latest_df = materialize(
            latest_per_key(batch_df, key, ["last_export", "last_row_no"]),
            "latest-profiles",
        )
        position = struct("last_export", "last_row_no")
        roster_df = transaction.read(
            ROSTER, transaction.partitions_of(ROSTER, latest_df)
        )
        current_df = filter_to_batch_keys(roster_df, latest_df, key).select(
            *key, position.alias("current")
        )
        updates_df = latest_df.join(current_df, key, "left").filter(
            col("current").isNull() | (position > col("current"))
        )
        merge(transaction, ROSTER, updates_df)

    profiles_df = usable(screen(records, CAREGIVERS, rules))
    profiles_df = profiles_df.withColumnsRenamed(
        {"export_date": "last_export", "row_no": "last_row_no"}
    )
    return create_idempotent_writer(profiles_df, store, ROSTER, upsert_batch)


def hold_orphan_visits(
    visit_records: DataFrame,
    caregiver_records: DataFrame,
    caregivers: DataFrame,
    store: Store,
    wait_days: int = 14,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain the `held_visits` table: visit records with no match in `caregivers`, and their outcomes.

    A visit is 'released' once a matching caregiver record arrives, exported at most `wait_days` after it.
    It is 'expired' once any export reaches that deadline without a match, and 'waiting' until then. If
    the caregiver stream lags, a record that was exported in time still releases an expired visit.
    """

    def create_state_tables(transaction: Transaction) -> None:
        visit_schema = (
            "row_no bigint, carelog_id string, caregiver_id string, export_date date"
        )
        transaction.create(
            HELD_VISITS,
            f"{visit_schema}, outcome string, released_on date",
            ["row_no"],
            "export_date",
        )
        transaction.create(CAREGIVER_ARRIVALS, "caregiver_id string, arrived date")

    def update_outcomes(transaction: Transaction, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df, "export-events")
        export_dates = [
            transaction.base.marks.get(_LATEST_EXPORT_MARKER),
            events_df.agg(F.max("export_date").cast("string")).first()[0],
        ]
        latest_export = max(filter(None, export_dates), default=None)
        transaction.mark(_LATEST_EXPORT_MARKER, latest_export)
        unmatched_df = events_df.filter(col("caregiver_id").isNotNull()).join(
            caregivers, "caregiver_id", "left_anti"
        )

        stored_arrivals_df = transaction.read(CAREGIVER_ARRIVALS)
        batch_arrivals_df = (
            unmatched_df.filter(~col("is_visit"))
            .groupBy("caregiver_id")
            .agg(F.min("export_date").alias("arrived"))
        )
        new_arrivals_df = transaction.append(
            CAREGIVER_ARRIVALS,
            batch_arrivals_df.join(stored_arrivals_df, "caregiver_id", "left_anti"),
        )

        held_df = transaction.read(HELD_VISITS).filter(col("outcome") != RELEASED)
        pending_df = held_df.unionByName(
            unmatched_df.filter("is_visit").select(*_HELD_VISIT_COLUMNS),
            allowMissingColumns=True,
        )
        arrivals_df = stored_arrivals_df.unionByName(new_arrivals_df)
        merge(
            transaction,
            HELD_VISITS,
            _get_changed_outcomes(pending_df, arrivals_df, latest_export, wait_days),
        )

    store.transact(create_state_tables)
    # Dropped records get a null caregiver ID, but still advance the latest export date used for expiry.
    valid_caregiver_id = when(col("dropped").isNull(), col("caregiver_id")).alias(
        "caregiver_id"
    )
    visits_df = annotate_records(visit_records, CARELOGS, rules).select(
        *EXPORT_ORDER, "carelog_id", valid_caregiver_id
    )
    profiles_df = annotate_records(caregiver_records, CAREGIVERS, rules).select(
        "export_date", valid_caregiver_id
    )
    events_df = visits_df.withColumn("is_visit", lit(True)).unionByName(
        profiles_df.withColumn("is_visit", lit(False)), allowMissingColumns=True
    )
    return create_idempotent_writer(events_df, store, HELD_VISITS, update_outcomes)


def _get_changed_outcomes(
    visits_df: DataFrame,
    arrivals_df: DataFrame,
    latest_export: str | None,
    wait_days: int,
) -> DataFrame:
    """Return the visits whose recomputed outcome differs from their `outcome` column."""
    deadline = date_add("export_date", wait_days)
    arrived_in_time = col("arrived") <= deadline
    outcome = (
        when(arrived_in_time, RELEASED)
        .when(lit(latest_export).cast("date") >= deadline, EXPIRED)
        .otherwise(WAITING)
    )
    released_on = when(arrived_in_time, greatest("export_date", "arrived"))
    return (
        visits_df.join(arrivals_df, "caregiver_id", "left")
        .filter(~outcome.eqNullSafe(col("outcome")))
        .select(
            *_HELD_VISIT_COLUMNS,
            outcome.alias("outcome"),
            released_on.alias("released_on"),
        )
    )
