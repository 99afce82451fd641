from __future__ import annotations

from datetime import date, datetime

from caretally.operators.cleaning import LENIENT_RULES, clean_records
from caretally.quality.exports import column_violations, dropped_rows
from caretally.schema import CAREGIVERS, CARELOGS, TABLES
from caretally.sources.tables import DataFolder
from tests.support import caregiver_record, exported, rows_of, visit_record


def test_null_markers_are_column_specific(spark):
    records = [
        caregiver_record(
            "", "", first_name="None", location_name="None", locations_id="0"
        ),
        caregiver_record(
            "p",
            "c",
            first_name=" ",
            location_name="none",
            locations_id="00",
            status=None,
        ),
        caregiver_record("q", "d", locations_id="None"),
    ]
    cleaned_df = clean_records(exported(spark, CAREGIVERS, records), CAREGIVERS)
    assert rows_of(
        cleaned_df,
        "profile_id",
        "first_name",
        "location_name",
        "locations_id",
        "status",
        "bad_integer",
    ) == [
        ("", "None", None, None, "", False),
        ("p", " ", "none", 0, None, False),
        ("q", None, None, None, "", True),
    ]


def test_birthday_is_parsed_as_utc_date(spark):
    raw_df = exported(
        spark,
        CAREGIVERS,
        [caregiver_record("p", "c", birthday_date="1990-05-01T23:30:00-05:00")],
    )
    assert rows_of(clean_records(raw_df, CAREGIVERS), "birthday_date") == [
        (date(1990, 5, 2),)
    ]


def test_invalid_date_takes_precedence_over_missing_schedule(spark):
    records = [
        visit_record("a", "c", start_datetime="None", clock_out_actual_datetime="soon"),
        visit_record("b", "c", start_datetime=None, end_datetime=" "),
        visit_record("kept", "c", clock_in_actual_datetime="None"),
    ]
    assert rows_of(dropped_rows(exported(spark, CARELOGS, records), CARELOGS)) == [
        (1, "a", "invalid_date", "clock_out_actual_datetime", "soon"),
        (2, "b", "missing_schedule", "start_datetime", None),
    ]


def test_lenient_rules_keep_recoverable_records(spark):
    records = [
        visit_record(
            "a",
            "c",
            start_datetime="03/10/2025 08:15",
            clock_in_actual_datetime="?",
            split="TRUE",
            parent_id="0",
        ),
        visit_record("b", "c", start_datetime="13/10/2025"),
    ]
    cleaned_df = clean_records(
        exported(spark, CARELOGS, records), CARELOGS, LENIENT_RULES
    )
    assert rows_of(
        cleaned_df,
        "carelog_id",
        "start_datetime",
        "clock_in_actual_datetime",
        "split",
        "parent_id",
    ) == [("a", datetime(2025, 3, 10, 8, 15), None, True, None)]


def test_length_limits_count_characters_and_ignore_trailing_spaces(spark):
    records = [
        caregiver_record("p", "c", gender="é" * 50 + "   "),
        caregiver_record("q", None, gender="x" * 50 + "\t", locations_id="3000000000"),
        caregiver_record("dropped", None, birthday_date="?"),
    ]
    violations_df = column_violations(exported(spark, CAREGIVERS, records), CAREGIVERS)
    assert rows_of(violations_df, "row_no", "column_name", "violation") == [
        (2, "caregiver_id", "null"),
        (2, "gender", "too_long"),
        (2, "locations_id", "bad_integer"),
    ]


def test_every_record_is_either_kept_or_dropped(spark, odd_folder):
    for table in TABLES:
        raw_df = DataFolder(spark, odd_folder).exported(table)
        row_numbers = rows_of(clean_records(raw_df, table), "row_no") + rows_of(
            dropped_rows(raw_df, table), "row_no"
        )
        assert sorted(row_numbers) == rows_of(raw_df, "row_no")
