"""Check that reports published together share table scans and match their standalone results."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from caretally.loading.common import create_scratch_store
from caretally.reports.publishing import STANDARD_REPORTS, publish_reports
from caretally.sources.tables import DataFolder
from caretally.workspace import map_concurrently
from tests.event_log import collect_task_metrics, total
from tests.support import MONDAY, caregiver, rows_of, make_visit, write_data_folder

# All names and notes are synthetic test data.
EDGE_CASE_TABLES = {
    "caregivers": [
        *[caregiver("twice", first_name="Ada", last_name="Example")] * 2,
        caregiver("nameless", agency_id=None),
        caregiver("absent"),
        caregiver("idle"),
        caregiver(None),
    ],
    "carelogs": [
        *[
            make_visit(
                "v1", "twice", hours=25, documentation="provided provided <b>care</b>"
            )
        ]
        * 2,
        make_visit(
            "v2", "twice", MONDAY + timedelta(weeks=1), hours=-1, documentation=" "
        ),
        make_visit(
            "v3", "nameless", hours=50, start_datetime=None, documentation="x" * 1_001
        ),
        make_visit(None, "nameless", hours=0.1, status=0),
        make_visit("v5", "absent", hours=None),
        make_visit("v6", "unknown", hours=2, documentation="ok"),
        make_visit("v7", None, hours=3, documentation="fine"),
    ],
}


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_published_reports_match_standalone_reports(spark, store, tmp_path, tables):
    data = DataFolder(spark, write_data_folder(tmp_path / "data", **tables))
    publish_reports(create_scratch_store(spark, data).snapshot(), store)

    def assert_report_matches(name: str) -> None:
        published_df = store.read(name)
        standalone_df = STANDARD_REPORTS[name](data.visits, data.caregivers)
        assert (published_df.dtypes, rows_of(published_df)) == (
            standalone_df.dtypes,
            rows_of(standalone_df),
        ), name

    map_concurrently(spark, assert_report_matches, STANDARD_REPORTS)


def test_publishing_shares_scans_of_both_tables(spark, event_log, store, tmp_path):
    row_count = 2_000
    caregivers = [caregiver(f"c{i}") for i in range(row_count)]
    visits = [
        make_visit(f"v{i}", f"c{i % 3}", MONDAY + timedelta(hours=i), 1 + i / 9_999)
        for i in range(row_count)
    ]
    source_store = create_scratch_store(
        spark,
        DataFolder(
            spark,
            write_data_folder(
                tmp_path / "data", caregivers=caregivers, carelogs=visits
            ),
        ),
    )
    metrics = collect_task_metrics(
        spark,
        event_log,
        {"publish": partial(publish_reports, source_store.snapshot(), store)},
    )
    # Six scans of visits (totals, weekly aggregates, schedule profile and three for outliers) plus one of caregivers.
    assert (
        total(metrics["publish"], "Input Metrics", "Records Read") // row_count == 6 + 1
    )
