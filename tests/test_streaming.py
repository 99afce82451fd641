"""Test streaming queries with hand-written input, a restart after each input file, and micro-batch replay."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from caretally.loading.common import create_tables
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.sources.store import Transaction
from caretally.sources.tables import DataFolder
from caretally.streaming import loads, monitors
from caretally.streaming.inbox import run_until_caught_up, read_inbox_stream
from tests.support import (
    EXPORT_DATES,
    MONDAY,
    caregiver,
    caregiver_record,
    create_df,
    rows_of,
    make_visit,
    visit_record,
    write_data_folder,
)


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.schema = schema

    def deliver(self, *rows):
        """Append rows to the source folder and return a new streaming DataFrame over all of its files."""
        create_df(self.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return read_inbox_stream(self.spark, self.path, self.schema)


@pytest.fixture
def visits(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "visits", CARELOGS.schema)


@pytest.fixture
def visit_records(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "visit-records", CARELOGS.export_schema)


@pytest.fixture
def caregiver_records(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "caregiver-records", CAREGIVERS.export_schema
    )


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that fails a query after the store commit but before Spark checkpoints the batch as done."""
    original_commit = Transaction.commit

    def commit_and_fail(transaction):
        original_commit(transaction)
        raise RuntimeError("stopped on purpose")

    def run(writer):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Transaction, "commit", commit_and_fail)
            run_until_caught_up(writer)

    return run


def with_export_position(export_index: int, row_no: int, record: dict) -> dict:
    return record | {"export_date": EXPORT_DATES[export_index], "row_no": row_no}


def test_replayed_batch_does_not_duplicate_alerts(
    spark, store, visits, crash_after_commit
):
    caregivers_df = create_df(spark, CAREGIVERS.schema, [caregiver("c")])
    cancelled_visit = make_visit("v1", "c", hours=None, status=0)
    crash_after_commit(
        monitors.raise_reliability_alerts(
            visits.deliver(cancelled_visit), caregivers_df, store
        )
    )
    run_until_caught_up(
        monitors.raise_reliability_alerts(
            visits.deliver(make_visit("v2", "c", hours=None)), caregivers_df, store
        )
    )
    alerts = rows_of(store.read(monitors.RELIABILITY_ALERTS), "carelog_id", "issue")
    assert alerts == [("v1", "cancelled"), ("v1", "missed"), ("v2", "missed")]


def test_overtime_week_is_deleted_and_reinserted_after_crash_recovery(
    store, visits, crash_after_commit
):
    crash_after_commit(
        monitors.track_overtime_weeks(
            visits.deliver(make_visit("v1", "c", hours=41)), store
        )
    )
    assert rows_of(store.read(monitors.OVERTIME_WEEKS), "visits", "weekly_hours") == [
        (1, 41.0)
    ]
    for carelog_id, hours, expected in [("v2", -1, []), ("v3", 2, [(3, 42.0)])]:
        run_until_caught_up(
            monitors.track_overtime_weeks(
                visits.deliver(make_visit(carelog_id, "c", hours=hours)), store
            )
        )
        assert (
            rows_of(store.read(monitors.OVERTIME_WEEKS), "visits", "weekly_hours")
            == expected
        )


def test_late_arriving_visit_merges_two_work_stretches(store, visits):
    def at_hour(offset):
        return MONDAY + timedelta(hours=offset)

    separate_visits = [
        make_visit(f"v{offset}", "c", at_hour(offset)) for offset in (0, 9, 99)
    ]
    run_until_caught_up(
        monitors.track_work_stretches(visits.deliver(*separate_visits), store)
    )
    assert store.read(monitors.WORK_STRETCHES).count() == 3
    late_visits = [
        make_visit("between", "c", at_hour(4)),
        make_visit("before", "c", at_hour(-2)),
    ]
    run_until_caught_up(
        monitors.track_work_stretches(visits.deliver(*late_visits), store)
    )
    assert rows_of(store.read(monitors.WORK_STRETCHES)) == [
        ("c", at_hour(-2), at_hour(10), 4),
        ("c", at_hour(99), at_hour(100), 1),
    ]


def test_out_of_order_record_does_not_overwrite_newer_roster_row(
    store, caregiver_records
):
    updates = [
        (1, 5, "first", "first"),
        (0, 9, "older", "first"),
        (1, 6, "newer", "newer"),
    ]
    for export_index, row_no, status, expected_status in updates:
        record = with_export_position(
            export_index, row_no, caregiver_record("p", "c", status=status)
        )
        run_until_caught_up(
            loads.track_roster(caregiver_records.deliver(record), store)
        )
        assert rows_of(store.read(loads.ROSTER), "status") == [(expected_status,)]


def test_first_valid_record_per_visit_is_loaded_exactly_once(
    spark, store, tmp_path, visit_records, crash_after_commit
):
    create_tables(
        store,
        DataFolder(
            spark, write_data_folder(tmp_path / "data", caregivers=[caregiver("c")])
        ),
    )
    first_batch = [
        with_export_position(0, 1, visit_record("v1", "c", status="1")),
        with_export_position(0, 2, visit_record("v2", "nobody")),
    ]
    crash_after_commit(loads.load_visits(visit_records.deliver(*first_batch), store))
    second_batch = [
        with_export_position(4, 3, visit_record("v1", "c", status="2")),
        with_export_position(4, 4, visit_record("v2", "c", status="3")),
    ]
    run_until_caught_up(loads.load_visits(visit_records.deliver(*second_batch), store))
    assert rows_of(store.read("carelogs"), "carelog_id", "status") == [
        ("v1", 1),
        ("v2", 3),
    ]
    assert rows_of(store.read("carelogs_quarantine"), "position", "reason") == [
        (2, "orphan")
    ]


def test_held_orphan_visits_persist_across_restarts(
    spark, store, visit_records, caregiver_records
):
    def run_and_get_outcomes(new_visits, new_caregivers):
        streams = visit_records.deliver(*new_visits), caregiver_records.deliver(
            *new_caregivers
        )
        run_until_caught_up(
            loads.hold_orphan_visits(
                *streams, create_df(spark, CAREGIVERS.schema, []), store
            )
        )
        return [
            row[1:]
            for row in rows_of(
                store.read(loads.HELD_VISITS), "row_no", "outcome", "released_on"
            )
        ]

    orphan_visits = [
        with_export_position(0, row_no, visit_record(name, name))
        for row_no, name in enumerate(["in-time", "lagging", "too-late"])
    ]
    assert run_and_get_outcomes(orphan_visits, []) == [("waiting", None)] * 3
    released = ("released", EXPORT_DATES[1])
    assert run_and_get_outcomes(
        [], [with_export_position(1, 1, caregiver_record("p", "in-time"))]
    ) == [released, *[("expired", None)] * 2]
    remaining_caregivers = [
        with_export_position(1, 2, caregiver_record("q", "lagging")),
        with_export_position(2, 3, caregiver_record("r", "too-late")),
    ]
    assert run_and_get_outcomes([], remaining_caregivers) == [
        released,
        released,
        ("expired", None),
    ]
