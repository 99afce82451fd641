"""An incrementally maintained summary table of each caregiver's weekly hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caretally.functions.exact import WIDE_INTEGER, micros_to_hours
from caretally.functions.visits import CLOCK_IN, CLOCK_OUT, START
from caretally.reports.common import aggregate_by_caregiver_week
from caretally.schema import CARELOGS
from caretally.sources.store import Store, Transaction

SUMMARY_TABLE = "weekly_hours"
ADDED_VISITS_TABLE = "weekly_hours_added_visits"

VISIT_COLUMNS = ("carelog_id", "caregiver_id", START, CLOCK_IN, CLOCK_OUT)

_WEEK_KEY = ["caregiver_id", "week_start"]
_SUMMARY_SCHEMA = f"caregiver_id string, week_start date, visits bigint, added_visits bigint, worked {WIDE_INTEGER}"
_ADDED_VISITS_SCHEMA = ", ".join(
    f"{field.name} {field.type}"
    for field in CARELOGS.fields
    if field.name in VISIT_COLUMNS
)


def build_summary(store: Store, visits: DataFrame) -> None:
    """Fully rebuild the summary from `visits`, overwriting any existing summary."""

    def rebuild(transaction: Transaction) -> None:
        transaction.create(
            SUMMARY_TABLE, _SUMMARY_SCHEMA, _WEEK_KEY, partition_by="week_start"
        )
        transaction.replace(
            SUMMARY_TABLE,
            aggregate_by_caregiver_week(visits).withColumn("added_visits", lit(0)),
        )
        if ADDED_VISITS_TABLE in transaction.base.tables:
            transaction.replace(ADDED_VISITS_TABLE, visits.filter(lit(False)))

    store.transact(rebuild)


def add_visits(store: Store, new_visits: DataFrame) -> None:
    """Add visits that were not part of the last full build, rewriting only the affected weekly partitions.

    The added visits are recorded in the same commit, so adding a visit again is a no-op.
    """

    def apply_increments(transaction: Transaction) -> None:
        transaction.create(ADDED_VISITS_TABLE, _ADDED_VISITS_SCHEMA, ["carelog_id"])
        unprocessed = new_visits.join(
            transaction.read(ADDED_VISITS_TABLE), "carelog_id", "left_anti"
        )
        added = transaction.append(
            ADDED_VISITS_TABLE, unprocessed.filter(col("caregiver_id").isNotNull())
        )
        increments = aggregate_by_caregiver_week(added).withColumn(
            "added_visits", col("visits")
        )
        affected_partitions = transaction.partitions_of(SUMMARY_TABLE, increments)
        combined = transaction.read(SUMMARY_TABLE, affected_partitions).unionByName(
            increments
        )
        totals = [
            F.sum(name).alias(name) for name in ("visits", "added_visits", "worked")
        ]
        transaction.replace(
            SUMMARY_TABLE,
            combined.groupBy(*_WEEK_KEY).agg(*totals),
            affected_partitions,
        )

    store.transact(apply_increments)


def read_summary(store: Store) -> DataFrame:
    return (
        store.read(SUMMARY_TABLE)
        .withColumn("hours", micros_to_hours(col("worked")))
        .drop("worked")
    )
