"""Streaming metrics and alerts for visits.

Visits can arrive months late and must still be counted, so these queries use no watermark. State is
limited to a few aggregates per group, never a row per visit.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_HOUR,
    elapsed_micros,
    exact_sum,
    micros_to_hours,
    micros_to_minutes,
)
from caretally.loading.merging import (
    DELETE_FLAG,
    partition_by_week,
    merge,
    build_change_set,
)
from caretally.operators.intervals import sessionize
from caretally.operators.rows import explode_matching_labels
from caretally.quality.exports import export_quality
from caretally.reports.attendance import daily_attendance
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver_week,
    to_clocked_spans,
    with_identity,
)
from caretally.sources.store import Store, Transaction
from caretally.streaming.sinks import create_idempotent_writer, create_upsert_writer
from caretally.workspace import materialize

DAILY_ATTENDANCE = "daily_attendance"
EXPORT_QUALITY = "export_quality"
OVERTIME_WEEKS = "overtime_weeks"
RELIABILITY_ALERTS = "reliability_alerts"
WORK_STRETCHES = "work_stretches"


def track_daily_attendance(visits: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the `daily_attendance` table: completed, missed, late and cancelled visits per agency and day."""
    key = ["agency_id", "visit_day"]
    return create_upsert_writer(
        daily_attendance(visits),
        store,
        DAILY_ATTENDANCE,
        key,
        partition_by_week("visit_day"),
    )


def track_export_quality(records: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the `export_quality` table, which flags agencies whose exports contain too many invalid visits."""
    return create_upsert_writer(
        export_quality(records),
        store,
        EXPORT_QUALITY,
        ["export_date", "agency_id"],
        "export_date",
    )


def track_overtime_weeks(
    visits: DataFrame,
    store: Store,
    full_week_hours: float = visit.OVERTIME_THRESHOLD_HOURS,
) -> DataStreamWriter:
    """Maintain the `overtime_weeks` table. A week is deleted if a negative-duration visit cancels its overtime."""
    durations_df = visits.withColumn(
        "positive", greatest(visit.actual_duration(), lit(0))
    )
    overtime_micros = visit.overtime(col("worked"), full_week_hours)
    # A week can only ever have been in the table if its positive durations alone exceed the threshold.
    weekly_df = (
        aggregate_by_caregiver_week(
            durations_df, exact_sum("positive").alias("ceiling")
        )
        .filter(visit.overtime(col("ceiling"), full_week_hours) > 0)
        .select(
            "caregiver_id",
            "week_start",
            "visits",
            micros_to_hours(col("worked")).alias("weekly_hours"),
            micros_to_hours(overtime_micros).alias("overtime_hours"),
            (overtime_micros == 0).alias(DELETE_FLAG),
        )
    )
    return create_upsert_writer(
        weekly_df, store, OVERTIME_WEEKS, ["caregiver_id", "week_start"], "week_start"
    )


def reliability_alerts(
    visits: DataFrame, caregivers: DataFrame, grace_minutes: float = visit.GRACE_MINUTES
) -> DataFrame:
    """Return one alert per visit and issue (missed, late or cancelled) for known caregivers, with their agency."""
    issue_conditions = {
        "missed": visit.is_missed(),
        "late": visit.is_late(grace_minutes),
        "cancelled": visit.is_cancelled(),
    }
    minutes_late = when(
        col("issue") == "late", micros_to_minutes(visit.arrival_delay())
    )
    return with_identity(
        explode_matching_labels(visits.drop("agency_id"), "issue", issue_conditions),
        caregivers,
    ).select(
        "carelog_id",
        "issue",
        *IDENTITY_COLUMNS,
        visit.START,
        minutes_late.alias("minutes_late"),
    )


def raise_reliability_alerts(
    visits: DataFrame, caregivers: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each incoming visit's alerts to the `reliability_alerts` table exactly once."""
    schema = reliability_alerts(visits, caregivers).schema.toNullable().toDDL()
    store.transact(lambda transaction: transaction.create(RELIABILITY_ALERTS, schema))

    def append_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(RELIABILITY_ALERTS, reliability_alerts(batch_df, caregivers))

    projected_df = visits.select(
        "carelog_id", "caregiver_id", visit.START, visit.CLOCK_IN, "status"
    )
    return create_idempotent_writer(
        projected_df, store, RELIABILITY_ALERTS, append_alerts
    )


def track_work_stretches(
    visits: DataFrame, store: Store, rest_hours: float = 8
) -> DataStreamWriter:
    """Maintain the `work_stretches` table: each caregiver's valid visits, sessionized with a gap of `rest_hours`.

    The table itself is the state. A batch's stretches are merged with stored stretches within the gap, so a
    late-arriving visit can connect two stretches of any age. Only the changed weekly partitions are written.
    """
    schema = "caregiver_id string, stretch_start timestamp_ntz, stretch_end timestamp_ntz, visits bigint"
    key = ["caregiver_id", "stretch_start"]
    store.transact(
        lambda transaction: transaction.create(
            WORK_STRETCHES, schema, key, partition_by_week("stretch_start")
        )
    )
    gap_micros = round(rest_hours * MICROS_PER_HOUR)

    def merge_stretches(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            sessionize(batch_df, ["caregiver_id"], gap_micros, "visits"),
            "new-stretches",
        )
        # Min/max statistics let the scan skip files whose stretches ended long before the batch's earliest start.
        earliest_start = lit(
            incoming_df.agg(F.min("begins").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        stored_df = transaction.read(WORK_STRETCHES).filter(
            col("stretch_end") > earliest_start - timedelta(microseconds=gap_micros)
        )
        is_within_gap = (elapsed_micros("stretch_end", "begins") < gap_micros) & (
            elapsed_micros("ends", "stretch_start") < gap_micros
        )
        affected_df = stored_df.join(
            incoming_df,
            (stored_df.caregiver_id == incoming_df.caregiver_id) & is_within_gap,
            "left_semi",
        )
        merged_df = sessionize(
            incoming_df.union(affected_df), ["caregiver_id"], gap_micros, "visits"
        )
        merge(
            transaction,
            WORK_STRETCHES,
            build_change_set(affected_df, merged_df.toDF(*stored_df.columns)),
        )

    spans_df = to_clocked_spans(visits, "caregiver_id").withColumn("visits", lit(1))
    return create_idempotent_writer(spans_df, store, WORK_STRETCHES, merge_stretches)
