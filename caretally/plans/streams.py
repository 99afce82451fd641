"""Plans that replay a table through a streaming job, restart the job halfway, and return its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from caretally.functions.visits import CLOCK_IN, CLOCK_OUT, START
from caretally.loading.common import create_scratch_store
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.sources.tables import DataFolder
from caretally.streaming import loads, monitors
from caretally.streaming.inbox import replay


def stream_load_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all visit exports into the store and return the visits table."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    replay(
        [data.exported(CARELOGS)],
        col("export_date"),
        partial(loads.load_visits, store=store),
    )
    return store.read(CARELOGS.name)


def stream_latest_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest streamed record for each profile and return the roster."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(
        loads.track_roster, store=store, start_from=data.location(CAREGIVERS.name)
    )
    replay([data.exported(CAREGIVERS)], col("export_date"), job)
    return store.read(loads.ROSTER).drop("last_row_no")


def stream_visits_awaiting_caregiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streamed visits with no matching caregiver and report each as released, expired or still waiting."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(loads.hold_orphan_visits, caregivers=data.caregivers, store=store)
    replay(
        [data.exported(CARELOGS), data.exported(CAREGIVERS)], col("export_date"), job
    )
    return store.read(loads.HELD_VISITS)


def stream_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late visit records per export and agency, with an alert flag."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    replay(
        [data.exported(CARELOGS)],
        col("export_date"),
        partial(monitors.track_export_quality, store=store),
    )
    return store.read(monitors.EXPORT_QUALITY)


def stream_reliability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every missed, late or cancelled visit."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(
        monitors.raise_reliability_alerts, caregivers=data.caregivers, store=store
    )
    _replay_visits(data, ["carelog_id", "caregiver_id", START, CLOCK_IN, "status"], job)
    return store.read(monitors.RELIABILITY_ALERTS)


def stream_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance per agency and day, including late-arriving records."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(monitors.track_daily_attendance, store=store)
    _replay_visits(data, ["agency_id", START, CLOCK_IN, CLOCK_OUT, "status"], job)
    return store.read(monitors.DAILY_ATTENDANCE)


def stream_overtime_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the weeks in which a caregiver exceeds 40 hours."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(monitors.track_overtime_weeks, store=store)
    _replay_visits(data, ["caregiver_id", START, CLOCK_IN, CLOCK_OUT], job)
    return store.read(monitors.OVERTIME_WEEKS)


def stream_work_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each caregiver's visits into work stretches separated by at least eight hours of rest."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    job = partial(monitors.track_work_stretches, store=store)
    _replay_visits(data, ["caregiver_id", CLOCK_IN, CLOCK_OUT], job)
    return store.read(monitors.WORK_STRETCHES)


def _replay_visits(
    data: DataFolder,
    columns: Sequence[str],
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay all visits in two batches, split by hash rather than event time so the second is full of late data."""
    replay([data.visits.select(*columns)], xxhash64(*columns) >= 0, job)
