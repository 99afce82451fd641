"""End-to-end CLI tests, from CSV input to reports. All people and visits are synthetic."""

from __future__ import annotations

import gzip
import shutil
import time
from pathlib import Path

import pytest

from caretally.cli import main
from caretally.loading.csv_job import run_loads
from caretally.sources.database import trial_database
from caretally.sources.store import Store
from tests.support import with_row_numbers, rows_of, visit_record, write_data_folder

CAREGIVERS_CSV = "caregiver_id,profile_id,agency_id,franchisor_id,first_name,last_name\nc1,p1,a,f,Ann,Lee\nc2,p1,a,f\n"
VISITS_HEADER = "franchisor_id,agency_id,carelog_id,caregiver_id,start_datetime,end_datetime,documentation\n"
VISITS_CSV = (
    VISITS_HEADER
    + 'f,a,v1,c1,2025-03-10 08:00,2025-03-10 09:00,"two\r\nlines"\n,,\nf,a,v2,c1,never,\n'
)
ORPHAN_CSV = VISITS_CSV + "f,a,v3,nobody,2025-03-10,2025-03-11\n"

pytestmark = pytest.mark.usefixtures("spark")


def write_input_folder(tmp_path: Path, **files: str) -> str:
    (tmp_path / "input").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "input" / f"{name}.csv").write_bytes(content.encode())
    return str(tmp_path / "input")


def test_load_is_idempotent_and_results_are_queryable(spark, store, tmp_path, capsys):
    input_dir = write_input_folder(
        tmp_path, caregivers=CAREGIVERS_CSV, carelogs=VISITS_CSV
    )
    assert main(["load", input_dir, input_dir, "--store", store.path]) == 0
    first_report, second_report = capsys.readouterr().out.split("\n\n")
    assert (
        "caregivers: loaded; 2 read, 0 dropped, 2 offered, 1 inserted, 1 stored"
        in first_report
    )
    assert (
        "carelogs: loaded; 2 read, 1 dropped, 1 offered, 1 inserted, 1 stored"
        in first_report
    )
    assert "load carelogs: " in first_report and "rows/s" in first_report
    assert second_report.count("0 inserted, 1 stored") == 2
    assert rows_of(store.read("carelogs"), "documentation") == [("two\r\nlines",)]

    assert (
        main(
            [
                "report",
                "visit_completion",
                "--store",
                store.path,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [
        ("c1", "Ann Lee", "a", 0, 1, 0.0)
    ]
    assert main(["run", "caregiver_scorecard", "--data", store.path]) == 0
    assert "Ann Lee" in capsys.readouterr().out
    assert (
        main(["sql", "SELECT upper(last_name) FROM caregivers", "--store", store.path])
        == 0
    )
    assert "LEE" in capsys.readouterr().out


def test_rejected_visits_fail_run_without_rolling_back_caregivers(
    store, tmp_path, capsys
):
    input_dir = write_input_folder(
        tmp_path, caregivers=CAREGIVERS_CSV, carelogs=ORPHAN_CSV
    )
    assert main(["load", input_dir, "--store", store.path]) == 1
    assert (
        "FAILED: carelogs: 1 new row(s) name an unknown caregiver, such as 'nobody'"
        in capsys.readouterr().out
    )
    assert (store.read("caregivers").count(), store.read("carelogs").count()) == (1, 0)

    assert main(["load", input_dir, "--store", store.path, "--quarantine"]) == 0
    assert rows_of(store.read("carelogs_quarantine"), "position", "reason") == [
        (5, "invalid_date"),
        (6, "orphan"),
    ]
    assert main(["read", "carelogs", "--store", store.path]) == 0
    assert "v1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("files", "cause"),
    [({}, "No CSV input"), ({"carelogs": VISITS_CSV + '"cut'}, "bad_quote")],
)
def test_unreadable_input_aborts_run_before_any_write(
    spark, tmp_path, capsys, files, cause
):
    input_dir = write_input_folder(tmp_path, caregivers=CAREGIVERS_CSV, **files)
    assert main(["load", input_dir, "--store", str(tmp_path / "store")]) == 1
    assert cause in capsys.readouterr().out
    assert not (tmp_path / "store").exists()
    assert Store(spark, str(tmp_path / "store")).snapshot().version == 0


def test_unreadable_input_does_not_block_later_inputs(store, tmp_path, capsys):
    other_caregivers_csv = CAREGIVERS_CSV.replace("p1", "p9").replace("c1", "c9")
    malformed_dir = write_input_folder(
        tmp_path / "broken",
        caregivers=other_caregivers_csv,
        carelogs=VISITS_CSV + '"cut',
    )
    valid_dir = write_input_folder(
        tmp_path / "sound", caregivers=CAREGIVERS_CSV, carelogs=VISITS_CSV
    )
    assert (
        main(
            [
                "load",
                str(tmp_path / "absent"),
                malformed_dir,
                valid_dir,
                "--store",
                store.path,
            ]
        )
        == 1
    )
    reports = capsys.readouterr().out.split("\n\n")
    assert all(
        text in report
        for text, report in zip(
            ["No CSV input", "bad_quote", "succeeded"], reports, strict=True
        )
    )
    assert rows_of(store.read("caregivers"), "profile_id") == [("p1",)]


def test_corrupt_file_fails_only_its_own_run(store, tmp_path, capsys):
    corrupt_dir = write_input_folder(
        tmp_path / "damaged", caregivers=CAREGIVERS_CSV.replace("p1", "p9")
    )
    Path(corrupt_dir, "carelogs.csv").mkdir()
    # Deliberately truncate the gzip file.
    Path(corrupt_dir, "carelogs.csv", "part.csv.gz").write_bytes(
        gzip.compress(VISITS_CSV.encode())[:-20]
    )
    valid_dir = write_input_folder(
        tmp_path / "sound", caregivers=CAREGIVERS_CSV, carelogs=VISITS_CSV
    )
    assert main(["load", corrupt_dir, valid_dir, "--store", store.path]) == 1
    first_report, second_report = capsys.readouterr().out.split("\n\n")
    assert (
        "FAILED: Cannot read" in first_report
        and "part.csv.gz" in first_report
        and "succeeded" in second_report
    )
    assert rows_of(store.read("caregivers"), "profile_id") == [("p1",)]


def test_run_durations_sum_to_total_wall_time(spark, store, tmp_path):
    input_dir = write_input_folder(
        tmp_path, caregivers=CAREGIVERS_CSV, carelogs=VISITS_CSV
    )
    start = time.perf_counter()
    reports = run_loads(spark, [input_dir] * 3, store.path)
    assert (
        0.9
        < sum(report.seconds for report in reports) / (time.perf_counter() - start)
        <= 1
    )


def test_extract_round_trips_and_overwrites_previous_extract(spark, store, tmp_path):
    input_dir = write_input_folder(
        tmp_path, caregivers=CAREGIVERS_CSV + "c3,p3,b,\n", carelogs=VISITS_CSV
    )
    extract_store, reloaded_store = (
        Store(spark, str(tmp_path / name)) for name in ("extracts", "copy")
    )
    assert main(["load", input_dir, "--store", store.path]) == 0
    for _ in range(2):
        assert main(["extract", extract_store.path, "--store", store.path]) == 0
    franchisor_ids, extract_dirs = zip(*rows_of(extract_store.read("extracts")))
    assert franchisor_ids == ("", "f")
    assert main(["load", *extract_dirs, "--store", reloaded_store.path]) == 0
    assert rows_of(reloaded_store.read("carelogs")) == rows_of(store.read("carelogs"))
    # Nulls are written as empty fields, and an empty caregiver status loads as "" rather than null.
    assert rows_of(reloaded_store.read("caregivers")) == rows_of(
        store.read("caregivers").fillna({"status": ""})
    )


def test_store_maintenance_commands(spark, store, tmp_path, capsys):
    visits = [
        visit_record("v1", "c1", status="7"),
        visit_record("v3", "c1", start_datetime="09/01/2025"),
    ]
    uploads = [{"file_id": 1, "kind": "caregivers", "content": CAREGIVERS_CSV}]
    data_dir = write_data_folder(
        tmp_path / "data", carelogs_raw=with_row_numbers(visits), csv_uploads=uploads
    )

    def run_cli(*command: str) -> str:
        assert main([*command, "--store", store.path]) == 0
        return capsys.readouterr().out

    assert "ok" in run_cli("load-uploads", "--data", data_dir)
    assert "weekly_overtime" in run_cli(
        "publish", str(tmp_path / "reports"), "--exports", data_dir
    )
    assert "2025-03-17" in run_cli("receipts")
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(data_dir, "carelogs_raw.parquet"), tmp_path / "inbox")
    run_cli("load-stream", str(tmp_path / "inbox"))
    assert rows_of(store.read("carelogs_quarantine"), "carelog_id") == [("v3",)]
    assert run_cli("unused") == ""
    run_cli("upsert", "--data", data_dir)
    assert "inserted" in run_cli("retry", "--lenient")
    run_cli("compact", "carelogs")
    run_cli("archive")
    assert f"{store.path}/carelogs/" in run_cli("unused")
    assert rows_of(store.read("carelogs"), "carelog_id") == [("v3",)]
    assert rows_of(store.read("carelogs_archive"), "carelog_id", "status") == [
        ("v1", 7)
    ]
    assert main(["read", "absent", "--store", store.path]) == 1


def test_database_load_replicate_and_report(spark, configure, tmp_path, capsys):
    with trial_database(spark) as database:
        configure({"spark.caretally.database.url": database.url})
        rejected_dir = write_input_folder(
            tmp_path / "refused", caregivers=CAREGIVERS_CSV, carelogs=ORPHAN_CSV
        )
        valid_dir = write_input_folder(
            tmp_path / "sound", caregivers=CAREGIVERS_CSV, carelogs=VISITS_CSV
        )
        assert main(["load-database", rejected_dir, valid_dir]) == 1
        first_report, second_report = capsys.readouterr().out.split("\n\n")
        assert (
            "carelogs: refused; 3 read, 1 dropped, 2 offered, 0 inserted, 0 stored"
            in first_report
        )
        assert (
            "caregivers: loaded; 2 read, 0 dropped, 2 offered, 0 inserted, 1 stored"
            in second_report
        )
        assert "rows/s" in second_report and "succeeded" in second_report
        assert main(["replicate", "--store", str(tmp_path / "replica")]) == 0
        assert "carelogs: 1 added" in capsys.readouterr().out
        assert main(["report", "reliability_issues", "--database"]) == 0
    assert "Ann Lee" in capsys.readouterr().out


def test_plans_can_be_listed_and_run(odd_folder, capsys):
    assert main(["plans"]) == 0
    assert "weekly_overtime" in capsys.readouterr().out
    assert main(["run", "documentation_audit", "--data", odd_folder]) == 0
    assert "Suspicious Repetitive Patterns" in capsys.readouterr().out
