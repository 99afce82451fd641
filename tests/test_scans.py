"""Check each pipeline's input scan count and shuffle volume, summed over all of its Spark jobs."""

from __future__ import annotations

import hashlib
from datetime import timedelta
from functools import partial

from caretally import plans
from caretally.loading.common import create_tables
from caretally.loading.csv_job import run_load
from caretally.loading.extracts import write_extracts
from caretally.reports.publishing import STANDARD_REPORTS
from caretally.schema import CARELOGS
from caretally.sources.csv_files import read_csv
from caretally.sources.tables import DataFolder
from tests.event_log import collect_task_metrics, total
from tests.support import MONDAY, caregiver, make_visit, write_data_folder

VISIT_COUNT = 1_000
EXPECTED_SCAN_COUNTS = dict.fromkeys(STANDARD_REPORTS, 1) | {
    # Two histogram scans compute the exact thresholds, and a third scan selects the outliers.
    "duration_outliers": 3,
    # An initial scan of only the IDs finds unknown caregivers.
    "schedule_profile": 2,
    "approx_duration_percentiles": 1,
    "approx_duration_outliers": 2,
    # An initial scan picks the slice boundaries for large groups.
    "overlapping_visits": 2,
    "peak_concurrent_visits": 2,
    "overtime_by_visit": 2,
}
CAREGIVERS_CSV = "franchisor_id,agency_id,profile_id,caregiver_id\nf,a,p,c\n"
VISITS_HEADER = "franchisor_id,agency_id,carelog_id,caregiver_id,start_datetime,end_datetime,documentation\n"


def test_reports_scan_visits_expected_number_of_times(spark, event_log, tmp_path):
    visits = [
        make_visit(f"v{i}", "c", MONDAY + timedelta(hours=i), 1 + i / 9_999)
        for i in range(VISIT_COUNT)
    ]
    folder = write_data_folder(tmp_path, caregivers=[caregiver("c")], carelogs=visits)
    metrics = collect_task_metrics(
        spark,
        event_log,
        {
            name: partial(plans.get_catalog()[name], spark, folder)
            for name in EXPECTED_SCAN_COUNTS
        },
    )
    assert {
        name: total(metrics[name], "Input Metrics", "Records Read") // VISIT_COUNT
        for name in EXPECTED_SCAN_COUNTS
    } == EXPECTED_SCAN_COUNTS


def test_csv_load_does_not_shuffle_single_line_records_even_after_unclosed_quote(
    spark, event_log, tmp_path
):
    # The notes are synthetic, incompressible digests, so shuffling them would show up in the byte counts.
    notes = [hashlib.shake_128(b"%d" % i).hexdigest(1_000) for i in range(VISIT_COUNT)]
    single_line_records = "".join(
        f"f,a,v{i},c,2025-03-10,2025-03-11,{note}\n" for i, note in enumerate(notes)
    )
    row_prefix = "f,a,v0,c,2025-03-10,2025-03-11"
    reports = {}

    def load(name: str, first_note: str) -> None:
        (tmp_path / name).mkdir()
        (tmp_path / name / "caregivers.csv").write_text(CAREGIVERS_CSV)
        (tmp_path / name / "carelogs.csv").write_text(
            f'{VISITS_HEADER}{row_prefix},{first_note}\n{single_line_records}{row_prefix},"end"\n'
        )
        reports[name] = run_load(
            spark, str(tmp_path / name), str(tmp_path / name / "store")
        )

    first_notes = {"sound": '"two\nlines"', "stray": '"never closed'}
    metrics = collect_task_metrics(
        spark,
        event_log,
        {name: partial(load, name, note) for name, note in first_notes.items()},
    )
    assert (
        reports["sound"].rows_stored["carelogs"] == VISIT_COUNT
        and "bad_quote" in reports["stray"].failure
    )
    for name in first_notes:
        assert (
            total(metrics[name], "Shuffle Write Metrics", "Shuffle Bytes Written")
            < len(single_line_records) / 10
        )
    # The data is written twice: once to scratch space and once to the store.
    assert total(metrics["sound"], "Output Metrics", "Bytes Written") < 2.2 * len(
        single_line_records
    )


def test_multiline_records_are_shuffled_once(spark, event_log, tmp_path):
    # The notes are synthetic, incompressible digests, so every shuffle shows up in the byte counts.
    notes = [hashlib.shake_128(b"%d" % i).hexdigest(1_000) for i in range(VISIT_COUNT)]
    records = "".join(
        f'f,a,v{i},c,2025-03-10,2025-03-11,"{note}\nend"\n'
        for i, note in enumerate(notes)
    )
    (path := tmp_path / "carelogs.csv").write_text(VISITS_HEADER + records)
    metrics = collect_task_metrics(
        spark, event_log, {"read": partial(read_csv, spark, str(path), CARELOGS)}
    )
    assert total(
        metrics["read"], "Shuffle Write Metrics", "Shuffle Bytes Written"
    ) < 1.5 * len(records)


def test_extracts_scan_visits_once_when_all_caregivers_are_known(
    spark, event_log, store, tmp_path
):
    caregivers = [caregiver(f"c{i}", franchisor_id=f"f{i % 3}") for i in range(100)]
    visits = [make_visit(f"v{i}", f"c{i % 100}") for i in range(VISIT_COUNT)]
    data = DataFolder(
        spark,
        write_data_folder(tmp_path / "data", caregivers=caregivers, carelogs=visits),
    )
    metrics = collect_task_metrics(
        spark,
        event_log,
        {"extract": partial(write_extracts, data.visits, data.caregivers, store)},
    )
    # Caregivers are scanned twice: once for their own extracts and once for the IDs used to partition the visits.
    assert total(
        metrics["extract"], "Input Metrics", "Records Read"
    ) == VISIT_COUNT + 2 * len(caregivers)


def test_csv_load_looks_up_stored_caregivers_once(spark, event_log, store, tmp_path):
    caregivers = [caregiver(f"c{i}") for i in range(1_000)]
    create_tables(
        store,
        DataFolder(spark, write_data_folder(tmp_path / "data", caregivers=caregivers)),
    )
    (tmp_path / "caregivers.csv").write_text(CAREGIVERS_CSV)
    (tmp_path / "carelogs.csv").write_text(
        f"{VISITS_HEADER}f,a,v,c7,2025-03-10,2025-03-11,\n"
    )
    metrics = collect_task_metrics(
        spark, event_log, {"load": partial(run_load, spark, str(tmp_path), store.path)}
    )
    assert (store.count("caregivers"), store.count("carelogs")) == (
        len(caregivers) + 1,
        1,
    )
    # One scan for the row count and one to look up all IDs from both inputs.
    assert (
        total(metrics["load"], "Input Metrics", "Records Read") // len(caregivers) == 2
    )


def test_csv_load_skips_key_scan_for_rejected_input(spark, event_log, store, tmp_path):
    records = "".join(
        f"f,a,v{i},c,2025-03-10,2025-03-11,\n" for i in range(VISIT_COUNT)
    )
    (tmp_path / "caregivers.csv").write_text(CAREGIVERS_CSV)
    # The last record's key intentionally exceeds the length limit.
    (tmp_path / "carelogs.csv").write_text(
        f"{VISITS_HEADER}{records}f,a,{'v' * 256},c,2025-03-10,2025-03-11,\n"
    )
    metrics = collect_task_metrics(
        spark, event_log, {"load": partial(run_load, spark, str(tmp_path), store.path)}
    )
    assert (store.count("caregivers"), store.count("carelogs")) == (1, 0)
    # One scan of the raw text and one to count the cleaned records.
    assert total(metrics["load"], "Input Metrics", "Records Read") // VISIT_COUNT == 2
