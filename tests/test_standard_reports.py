"""Test the rows and sort order of the nine standard reports against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from caretally.reports import attendance, documentation, durations, overtime
from caretally.reports.publishing import STANDARD_REPORTS, publish_reports
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.sources.store import Store
from caretally.sources.tables import DataFolder
from tests.support import MONDAY, caregiver, create_df, rows_of, make_visit

# All names are made up for the test.
STAFF = [
    caregiver("cg1", first_name="Ann", last_name="Lee", agency_id="ag1"),
    caregiver("cg2", first_name="Bo", agency_id="ag1"),
    caregiver("cg3", first_name="Cy", last_name="Orr", agency_id="ag2"),
    caregiver("cg4", first_name="Di", last_name="Poe", agency_id="ag2"),
]


def with_late_arrival(minutes: int, row: dict) -> dict:
    return row | {"start_datetime": row["start_datetime"] - timedelta(minutes=minutes)}


VISITS = [
    make_visit(
        "V1", "cg1", datetime(2024, 1, 1, 6), 12, status=2, documentation="x" * 1001
    ),
    with_late_arrival(
        30,
        make_visit(
            "V2", "cg1", datetime(2024, 1, 2, 12, 30), 24, status=2, documentation="ok"
        ),
    ),
    with_late_arrival(
        31,
        make_visit(
            "V3", "cg1", datetime(2024, 1, 7, 23, 31), 8, documentation="a & b<br>"
        ),
    ),
    make_visit(
        "V4",
        "cg1",
        datetime(2024, 1, 8, 18),
        1,
        status=2,
        documentation="care provided provided",
    ),
    make_visit("V5", "cg2", datetime(2024, 1, 1, 11, 59), None, status=0),
    make_visit(
        "V6", "cg2", datetime(2024, 1, 2, 17), -1, status=-1, documentation="   "
    ),
    make_visit(
        "V7", "cg3", datetime(2024, 1, 1, 9), 42, status=2, documentation="ten chars."
    ),
]

EXPECTED = {
    "visit_completion": [
        ("cg1", "Ann Lee", "ag1", 4, 4, 100.0),
        ("cg2", None, "ag1", 1, 2, 50.0),
        ("cg3", "Cy Orr", "ag2", 1, 1, 100.0),
    ],
    "reliability_issues": [
        ("cg2", None, "ag1", 2, 1, 0, 2, 3, 150.0),
        ("cg1", "Ann Lee", "ag1", 4, 0, 1, 0, 1, 25.0),
    ],
    "visit_duration": [
        ("cg3", "Cy Orr", "ag2", 1, 1, 2520.0, 0, 0),
        ("cg1", "Ann Lee", "ag1", 4, 4, 675.0, 0, 0),
    ],
    "duration_outliers": [
        (
            "V4",
            "Ann Lee",
            "ag1",
            60.0,
            "Significantly Shorter",
            datetime(2024, 1, 8, 18),
            1044.0,
        ),
        (
            "V7",
            "Cy Orr",
            "ag2",
            2520.0,
            "Significantly Longer",
            datetime(2024, 1, 1, 9),
            1044.0,
        ),
    ],
    "documentation_grades": [
        ("cg1", "Ann Lee", "ag1", 4, 4, 100.0, 258.5, "Consistently Detailed"),
        ("cg3", "Cy Orr", "ag2", 1, 1, 100.0, 10.0, "Consistent"),
        ("cg2", None, "ag1", 2, 0, 0.0, 1.5, "Needs Improvement"),
    ],
    "documentation_audit": [
        ("Empty or Missing Documentation", 2, 28.57),
        ("Unusually Short Documentation (<10 characters)", 2, 28.57),
        ("Contains HTML or Special Characters", 1, 14.29),
        ("Suspicious Repetitive Patterns", 1, 14.29),
        ("Unusually Long Documentation (>1000 characters)", 1, 14.29),
    ],
    "weekly_overtime": [
        ("cg1", "Ann Lee", "ag1", 2, 1, 50.0, 22.5, 44.0, 4.0),
        ("cg3", "Cy Orr", "ag2", 1, 1, 100.0, 42.0, 42.0, 2.0),
    ],
    "agency_overtime": [("ag2", 1, 42.0, 1, 42.0, 1), ("ag1", 2, 44.0, 6, 22.0, 0)],
    "schedule_profile": [
        ("Monday", "Evening (18-22)", 1, 1.0, 0),
        ("Monday", "Morning (6-11)", 2, 27.0, 2),
        ("Sunday", "Night/Early (23-5)", 1, 8.0, 0),
        ("Tuesday", "Afternoon (12-17)", 2, 11.5, 1),
    ],
}


@pytest.fixture
def caregivers(spark):
    return create_df(spark, CAREGIVERS.schema, STAFF)


@pytest.fixture
def visits(spark):
    return create_df(spark, CARELOGS.schema, VISITS)


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_report_returns_expected_rows_in_order(visits, caregivers, name):
    assert (
        list(map(tuple, STANDARD_REPORTS[name](visits, caregivers).collect()))
        == EXPECTED[name]
    )


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_report_prunes_columns_and_reads_documentation_only_when_needed(
    spark, odd_folder, capsys, name
):
    data = DataFolder(spark, odd_folder)
    STANDARD_REPORTS[name](data.visits, data.caregivers).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert len(scans) == (1 if name == "documentation_audit" else 2)
    assert all(scan.count(",") < 5 for scan in scans)
    assert any("documentation" in scan for scan in scans) == name.startswith(
        "documentation"
    )


def test_thresholds_are_configurable(visits, caregivers):
    assert rows_of(
        attendance.reliability_issues(visits, caregivers, grace_minutes=29),
        "late_arrivals",
    ) == [(0,), (2,)]
    assert rows_of(
        overtime.weekly_overtime(visits, caregivers, 43.5), "total_overtime_hours"
    ) == [(0.5,)]
    assert rows_of(
        durations.duration_outliers(visits, caregivers, 50, 100), "carelog_id"
    ) == [("V3",), ("V4",)]
    grades_df = documentation.documentation_grades(
        visits, caregivers, detailed_length=1
    )
    assert ("cg2", "Detailed When Present") in rows_of(
        grades_df, "caregiver_id", "documentation_quality_category"
    )


def test_week_of_exactly_forty_hours_is_not_overtime(spark, caregivers):
    short_visits = [
        make_visit(f"v{i}", "cg1", MONDAY + timedelta(hours=i), 1 / 3)
        for i in range(120)
    ]
    assert overtime.weekly_overtime(
        create_df(spark, CARELOGS.schema, short_visits), caregivers
    ).isEmpty()
    short_visits[0]["clock_out_actual_datetime"] += timedelta(microseconds=1)
    assert (
        overtime.weekly_overtime(
            create_df(spark, CARELOGS.schema, short_visits), caregivers
        ).count()
        == 1
    )


def test_publish_reads_one_snapshot_and_overwrites_previous_reports(
    spark, store, tmp_path, visits, caregivers
):
    transaction = store.begin()
    for table, df in ((CAREGIVERS, caregivers), (CARELOGS, visits)):
        transaction.create(table.name, table.schema)
        transaction.append(table.name, df)
    populated_snapshot = transaction.commit()
    store.transact(lambda txn: txn.replace(CARELOGS.name, visits.limit(0)))

    report_store = Store(spark, str(tmp_path / "reports"))
    assert dict(rows_of(publish_reports(populated_snapshot, report_store))) == {
        name: len(rows) for name, rows in EXPECTED.items()
    }
    assert rows_of(report_store.read("weekly_overtime")) == EXPECTED["weekly_overtime"]
    row_counts = dict(rows_of(publish_reports(store.snapshot(), report_store)))
    assert row_counts == dict.fromkeys(EXPECTED, 0) | {"documentation_audit": 5}
