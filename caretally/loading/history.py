"""Maintain an SCD Type 2 history of each profile's agency, status and hiring stage across exports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from caretally.loading.merging import partition_by_bucket, merge
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_records
from caretally.operators.keys import first_per_key
from caretally.schema import CAREGIVERS
from caretally.sources.store import Store, Transaction
from caretally.workspace import materialize, scratch_scope

HISTORY_TABLE = "caregiver_history"
TRACKED_COLUMNS = ("agency_id", "status", "applicant_status")

_SCHEMA = "profile_id string, valid_from date, valid_to date, " + ", ".join(
    f"{name} string" for name in TRACKED_COLUMNS
)
# Closed versions are immutable, so they move to a partition for their `valid_to` date, which is never rewritten.
_PARTITION_BY = f"coalesce(CAST(valid_to AS STRING), concat('current-', {partition_by_bucket('profile_id')}))"
_MERGED_EXPORTS_KEY = f"{HISTORY_TABLE}/exports"


@scratch_scope()
def record_history(
    store: Store, records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Merge caregiver exports into the `caregiver_history` table, oldest first.

    A version is valid from the export that introduced its values until the next export that changes
    them; the current version has a null `valid_to`. Already merged exports are skipped. Backfilling is
    not supported, so a new export older than the last merged one raises an error.
    """
    key = ["profile_id", "valid_from"]
    store.transact(
        lambda transaction: transaction.create(
            HISTORY_TABLE, _SCHEMA, key, _PARTITION_BY
        )
    )
    merged_dates = [
        date.fromisoformat(day)
        for day in store.snapshot().marks.get(_MERGED_EXPORTS_KEY, [])
    ]
    new_records = records.filter(
        ~col("export_date").isin(merged_dates) & (col("profile_id") != "")
    )
    states = clean_records(new_records, CAREGIVERS, rules).select(
        "export_date", "profile_id", "row_no", *TRACKED_COLUMNS
    )
    states = materialize(
        first_per_key(states, ["export_date", "profile_id"], ["row_no"]),
        "profile-states",
    )
    for (day,) in sorted(states.select("export_date").distinct().collect()):
        store.transact(
            partial(
                _merge_export, states=states.filter(col("export_date") == day), day=day
            )
        )


def _merge_export(transaction: Transaction, states: DataFrame, day: date) -> None:
    merged_dates = transaction.base.marks.get(_MERGED_EXPORTS_KEY, [])
    if day.isoformat() in merged_dates:
        return
    if merged_dates and day.isoformat() < merged_dates[-1]:
        raise ValueError(
            f"The export of {day} is older than the history, which has reached {merged_dates[-1]}."
        )
    current = transaction.read(HISTORY_TABLE).filter(col("valid_to").isNull())
    changed = (
        states.select("profile_id", struct(*TRACKED_COLUMNS).alias("now"))
        .join(
            current.select(
                "profile_id", "valid_from", struct(*TRACKED_COLUMNS).alias("before")
            ),
            "profile_id",
            "left",
        )
        .filter(~col("now").eqNullSafe(col("before")))
        .withColumn("day", lit(day))
    )
    close_and_open_expr = "stack(2, valid_from, day, before, day, NULL, now) AS (valid_from, valid_to, state)"
    versions = changed.selectExpr("profile_id", close_and_open_expr).filter(
        col("valid_from").isNotNull()
    )
    merge(
        transaction,
        HISTORY_TABLE,
        versions.select("profile_id", "valid_from", "valid_to", "state.*"),
    )
    transaction.mark(_MERGED_EXPORTS_KEY, [*merged_dates, day.isoformat()])
