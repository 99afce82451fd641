"""Test plans against hand-computed results on small synthetic inputs that cover boundary cases."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from caretally import plans
from caretally.functions.visits import CLOCK_IN, CLOCK_OUT, END
from tests.support import (
    EXPORT_DATES,
    MONDAY,
    caregiver,
    caregiver_record,
    with_row_numbers,
    rows_of,
    make_visit,
    visit_record,
    write_data_folder,
)

ONE_MICROSECOND = timedelta(microseconds=1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
SECOND, THIRD = ({"export_date": day} for day in EXPORT_DATES[1:3])


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: tuple[str, ...] = ()
    where: str = "true"


def offset_from_monday(days: float = 0, hours: float = 0) -> datetime:
    return MONDAY + timedelta(days=days, hours=hours)


def make_weekly_visits(
    caregiver_id: str, first_week: int, *weekly_hours: float
) -> list[dict]:
    return [
        make_visit(
            f"{caregiver_id}{week}", caregiver_id, offset_from_monday(7 * week), hours
        )
        for week, hours in enumerate(weekly_hours, first_week)
    ]


def make_documented_visits(
    caregiver_id: str, *day_note_pairs: tuple[int, str | None]
) -> list[dict]:
    return [
        make_visit(
            f"{caregiver_id}{i}",
            caregiver_id,
            offset_from_monday(day),
            documentation=note,
        )
        for i, (day, note) in enumerate(day_note_pairs)
    ]


EXAMPLES = {
    "franchisor_rollup": Example(
        {
            "caregivers": [
                caregiver("x"),
                caregiver("y", agency_id=""),
                caregiver("z", franchisor_id="g"),
            ],
            "carelogs": [
                *make_weekly_visits("x", 0, 3, -1, None),
                make_visit("booked", "y", franchisor_id="g"),
                make_visit("lost", "nobody"),
            ],
        },
        [
            ("agency", "f", "", 1, 1, 1, 1, 1.0),
            ("agency", "f", "a", 1, 1, 3, 2, 2.0),
            ("agency", "g", "a", 1, 0, 0, 0, 0.0),
            ("all", None, None, 3, 2, 4, 3, 3.0),
            ("franchisor", "f", None, 2, 2, 4, 3, 3.0),
            ("franchisor", "g", None, 1, 0, 0, 0, 0.0),
        ],
    ),
    "tenant_mismatches": Example(
        {
            "caregivers": [caregiver("x")],
            "carelogs": [
                *[
                    make_visit("0", "x"),
                    make_visit("1", "x", agency_id="A"),
                    make_visit("2", "x", franchisor_id=""),
                ],
                *[
                    make_visit("3", "x", agency_id="a ", franchisor_id="g"),
                    make_visit("4", "X", agency_id="b"),
                ],
            ],
        },
        [
            ("1", "x", "A", "a", "f", "f", "agency"),
            ("2", "x", "a", "a", "", "f", "franchisor"),
            ("3", "x", "a ", "a", "g", "f", "both"),
        ],
    ),
    "top_caregivers_per_agency": Example(
        {
            "caregivers": [caregiver(name) for name in "vwxyz"],
            "carelogs": [
                *(
                    make_visit(str(i), name, agency_id="elsewhere")
                    for i, name in enumerate("vvvvwwwxxyz")
                ),
                *[
                    make_visit("backwards", "y", hours=-1),
                    make_visit("missed", "z", hours=None),
                    make_visit("next", "z", offset_from_monday(31)),
                ],
            ],
        },
        [
            (JANUARY, "v", 4, 1),
            (JANUARY, "w", 3, 2),
            (JANUARY, "x", 2, 3),
            (JANUARY, "y", 2, 3),
            (FEBRUARY, "z", 1, 1),
        ],
        ("visit_month", "caregiver_id", "completed_visits", "place"),
    ),
    "idle_caregivers": Example(
        {
            "caregivers": [
                *(caregiver(name, status="active") for name in ("27", "28", "never")),
                caregiver("x", status="Active"),
            ],
            "carelogs": [
                make_visit("1", "27", offset_from_monday(1)),
                make_visit("2", "28", offset_from_monday(0, 23)),
                make_visit("3", "never", offset_from_monday(28), None),
            ],
        },
        [("28", "a", JANUARY, 28), ("never", "a", None, None)],
    ),
    "applicant_funnel": Example(
        {
            "caregivers": [
                caregiver(
                    "v",
                    applicant_status=" Hired ",
                    applicant=True,
                    onboarding_date=MONDAY,
                ),
                caregiver("w", applicant_status="HIRED", applicant=False),
                *(
                    caregiver(name, applicant_status=stage)
                    for name, stage in zip("xyz", [None, " ", "None"])
                ),
            ],
            "carelogs": [
                make_visit("1", "v", hours=None),
                make_visit("2", "x"),
                make_visit("3", "x"),
            ],
        },
        [("a", "hired", 2, 1, 1, 0, 0.4), ("a", "unknown", 3, 0, 0, 1, 0.6)],
    ),
    "onboarding_retention": Example(
        {
            "caregivers": [
                caregiver(name, onboarding_date=day)
                for name, day in zip(
                    "xyz", [offset_from_monday(-1), offset_from_monday(-31), None]
                )
            ],
            "carelogs": [
                *[
                    make_visit("november", "x", offset_from_monday(-32)),
                    make_visit("before", "x", offset_from_monday(-20)),
                    make_visit("missed", "x", offset_from_monday(31), None),
                ],
                *[
                    *make_weekly_visits("x", 0, 1, 1),
                    *make_weekly_visits("y", 0, 1),
                    *make_weekly_visits("z", 0, 1),
                    make_visit("march", "y", offset_from_monday(60)),
                ],
            ],
        },
        [
            (date(2023, 12, 1), 0, 2, 1, 0.5),
            (date(2023, 12, 1), 1, 2, 2, 1.0),
            (date(2023, 12, 1), 3, 2, 1, 0.5),
        ],
    ),
    "schedule_overrun": Example(
        {
            "caregivers": [caregiver("x"), caregiver("y")],
            "carelogs": [
                *make_weekly_visits("x", 0, 1, 1.5, 0.25, 0, -1, None),
                make_visit("unplanned", "y", **{END: MONDAY}),
            ],
        },
        [("x", "a", 3, 3.0, 2.75, 1, 0.5, -0.25)],
    ),
    "overtime_by_visit": Example(
        {
            "carelogs": [
                *[
                    make_visit("9", "x", hours=3),
                    make_visit("10", "x", hours=40),
                    make_visit("missed", "x", offset_from_monday(1), None),
                ],
                *[
                    make_visit("back", "x", offset_from_monday(2), -5),
                    make_visit(
                        "sunday", "x", offset_from_monday(7) - ONE_MICROSECOND, 2.5
                    ),
                ],
                make_visit("monday", "x", offset_from_monday(7)),
            ]
        },
        [
            ("9", "x", JANUARY, 43.0, 3.0),
            ("back", "x", JANUARY, 38.0, -3.0),
            ("sunday", "x", JANUARY, 40.5, 0.5),
        ],
    ),
    "overtime_concentration": Example(
        {
            "caregivers": [*map(caregiver, "vwyz"), caregiver("x", agency_id="b")],
            "carelogs": [
                *[
                    *make_weekly_visits("v", 0, 50, 10),
                    *make_weekly_visits("w", 0, 41, 43),
                    *make_weekly_visits("x", 0, 44),
                    *make_weekly_visits("y", 0, 42),
                ],
                *[
                    *make_weekly_visits("z", 0, 40),
                    *make_weekly_visits("nobody", 0, 99),
                ],
            ],
        },
        [
            ("v", "a", 10.0, 0.625, 1, 0.5),
            ("w", "a", 4.0, 0.25, 2, 0.9),
            ("x", "b", 4.0, 1.0, 2, 0.9),
            ("y", "a", 2.0, 0.125, 4, 1.0),
        ],
    ),
    "overtime_streaks": Example(
        {
            "carelogs": [
                *make_weekly_visits("x", -2, 41, 42, 43, 40, 41, 41),
                *make_weekly_visits("y", 0, 41, 41),
                *make_weekly_visits("y", 3, 41),
            ]
        },
        [("x", date(2023, 12, 18), JANUARY, 3, 6.0)],
    ),
    "rolling_reliability": Example(
        {
            "carelogs": [
                make_visit("twice", "x", hours=None, status=-1),
                make_visit(
                    "just in time",
                    "x",
                    offset_from_monday(27),
                    **{CLOCK_IN: offset_from_monday(27, 0.5)},
                ),
                make_visit(
                    "just late",
                    "x",
                    offset_from_monday(28),
                    **{CLOCK_IN: offset_from_monday(28, 0.5) + ONE_MICROSECOND},
                ),
            ]
        },
        [
            ("x", JANUARY, 1, 2, 200.0),
            ("x", date(2024, 1, 28), 2, 2, 100.0),
            ("x", date(2024, 1, 29), 2, 1, 50.0),
        ],
    ),
    "clock_method_audit": Example(
        {
            "carelogs": [
                *make_weekly_visits("x", 0, 1, 2, 0, None),
                make_visit("phoned", "x", hours=-1, clock_in_method=2),
            ]
        },
        [("a", None, None, 3, 0.75, 1, 1), ("a", 2, None, 1, 0.25, 0, 1)],
    ),
    "visit_time_audit": Example(
        {
            "carelogs": [
                make_visit(
                    "at both limits",
                    "x",
                    hours=13,
                    **{CLOCK_IN: offset_from_monday(0, 1)},
                ),
                make_visit(
                    "beyond",
                    "x",
                    **{
                        CLOCK_IN: offset_from_monday(0, 1) + ONE_MICROSECOND,
                        CLOCK_OUT: offset_from_monday(0, 13) + ONE_MICROSECOND,
                    },
                ),
                make_visit("instant", "x", hours=0, **{END: MONDAY}),
                *[
                    make_visit("open", "x", **{CLOCK_OUT: None}),
                    make_visit("shut", "x", **{CLOCK_IN: None}),
                ],
                make_visit("missed", "x", hours=None),
            ]
        },
        [
            *[
                ("beyond", "clock_in_after_end"),
                ("beyond", "clock_left_running"),
                ("instant", "duration_not_positive"),
            ],
            *[
                ("instant", "schedule_not_positive"),
                ("open", "no_clock_out"),
                ("shut", "no_clock_in"),
            ],
        ],
        ("carelog_id", "finding"),
    ),
    "copied_notes": Example(
        {
            "carelogs": [
                *make_documented_visits(
                    "x",
                    (0, "Ate éclair"),
                    (0, " ate\r\n\tÉCLAIR "),
                    (1, "ate  éclair"),
                    (5, "ate éclair"),
                ),
                *make_documented_visits("no notes", *((day, None) for day in range(3))),
                *make_documented_visits(
                    "two days",
                    (0, "ate éclair"),
                    (0, "ate éclair"),
                    (1, "ate éclair"),
                    (2, "ate éclair."),
                ),
                *make_documented_visits(
                    "nine characters", *((day, " ate  lunch ") for day in range(3))
                ),
            ]
        },
        [("x", "ate éclair", 4, 3, MONDAY, offset_from_monday(5))],
    ),
    "doubled_words": Example(
        {
            "carelogs": [
                *make_documented_visits(
                    "x",
                    (0, "Provided provided, provided\r\nprovided"),
                    (0, "2provided\tPROVIDED"),
                    (0, None),
                ),
                *make_documented_visits(
                    "y",
                    (0, "uncompleted completed, done. Done, the theme"),
                    (0, "Été été; provided provided"),
                ),
            ]
        },
        [("provided", 3, 2), ("été", 1, 1)],
    ),
    "raw_column_profile": Example(
        {
            "carelogs_raw": with_row_numbers(
                [
                    *(
                        visit_record("v", "x", status=text)
                        for text in [None, "", "", "\t\xa0"]
                    ),
                    *(
                        visit_record("v", "x", status=text)
                        for text in ["None", "none", "ééééé"]
                    ),
                    visit_record("v", "x", status=None, **SECOND),
                ]
            )
        },
        [
            ("carelogs", EXPORT_DATES[0], "status", 7, 1, 2, 1, 1, 5, 5),
            ("carelogs", EXPORT_DATES[1], "status", 1, 1, 0, 0, 0, 0, None),
        ],
        where="column_name = 'status'",
    ),
    "nulled_values": Example(
        {
            "caregivers_raw": with_row_numbers(
                [
                    caregiver_record(
                        "p",
                        "x",
                        applicant="yes",
                        location_name="None",
                        locations_id="0",
                        gender="None",
                    ),
                    caregiver_record(
                        "q", "y", applicant="yes", locations_id="00", birthday_date=" "
                    ),
                    caregiver_record(
                        "dropped", "z", applicant="yes", birthday_date="never"
                    ),
                ]
            )
        },
        [
            ("applicant", "yes", 2),
            ("birthday_date", " ", 1),
            ("location_name", "None", 1),
            ("locations_id", "0", 1),
        ],
        ("column_name", "raw_value", "records"),
        where="raw_value != ''",
    ),
    "duplicate_keys": Example(
        {
            "carelogs_raw": with_row_numbers(
                [
                    *[
                        visit_record("", "x", start_datetime="?"),
                        visit_record("", "x"),
                        visit_record("", "x"),
                    ],
                    *[
                        visit_record("", "x", parent_id=None),
                        visit_record("", "x", **SECOND),
                    ],
                    *[
                        visit_record(None, "x"),
                        visit_record(None, "x"),
                        visit_record("v", "x"),
                        visit_record("V", "x"),
                    ],
                ]
            )
        },
        [("carelogs", EXPORT_DATES[0], "", 3, 2, 2)],
    ),
    "insert_if_absent": Example(
        {
            "carelogs": [make_visit("stored", "x")],
            "carelogs_raw": with_row_numbers(
                [
                    *[
                        visit_record("v", "later", **SECOND),
                        visit_record("v", "dropped", end_datetime=""),
                    ],
                    *[
                        visit_record("v", "first", status="x"),
                        visit_record("v", "second"),
                        visit_record("stored", "x"),
                    ],
                    *[
                        visit_record(None, "x"),
                        visit_record("", "nobody", status="2.9"),
                    ],
                ]
            ),
        },
        [(3, "v", "first", None), (7, "", "nobody", 2)],
        ("row_no", "carelog_id", "caregiver_id", "status"),
    ),
    "caregiver_id_clashes": Example(
        {
            "caregivers": [caregiver("x")],
            "caregivers_raw": with_row_numbers(
                caregiver_record(*ids)
                for ids in zip(
                    ["p-x", *"abcddef"],
                    ["y", "x", "", "", "y", "x", None, None],
                    strict=True,
                )
            ),
        },
        [("a", 2, "x", "p-x", 1), ("b", 3, "", None, 2), ("c", 4, "", None, 2)],
    ),
    "orphan_visits": Example(
        {
            "caregivers": [caregiver("x")],
            "carelogs": [make_visit("stored", "x")],
            "caregivers_raw": with_row_numbers(
                caregiver_record("p", "y", **overrides)
                for overrides in ({"birthday_date": "?"}, THIRD, SECOND)
            ),
            "carelogs_raw": with_row_numbers(
                [
                    *[
                        visit_record("early", "y"),
                        visit_record("same day", "y", **SECOND),
                    ],
                    visit_record("padded", "x "),
                    *[
                        visit_record("stored", "nobody"),
                        visit_record("fine", "x"),
                        visit_record("fine", "nobody"),
                    ],
                    visit_record("unnamed", None),
                ]
            ),
        },
        [
            ("early", 1, EXPORT_DATES[0], "y", EXPORT_DATES[1]),
            ("padded", 3, EXPORT_DATES[0], "x ", None),
        ],
    ),
    "skipped_corrections": Example(
        {
            "carelogs": [
                make_visit(key, "x", datetime(2025, 3, 10, 9), None, status=2)
                for key in ("respelled", "changed")
            ],
            "carelogs_raw": with_row_numbers(
                [
                    visit_record(
                        "respelled",
                        "x",
                        start_datetime="2025-03-10T10:00+01:00",
                        status="2.0",
                        **SECOND,
                    ),
                    *[
                        visit_record("respelled", "older"),
                        visit_record("changed", "X", status="?"),
                    ],
                    *[
                        visit_record("changed", "x", start_datetime="dropped"),
                        visit_record("new", "x"),
                    ],
                ]
            ),
        },
        [("changed", 3, "caregiver_id,start_datetime,status")],
    ),
    "same_person_profiles": Example(
        {
            "caregivers": [
                *(caregiver(f"ten{i}", email="ten@example.com") for i in range(10)),
                *(
                    caregiver(f"eleven{i}", email="eleven@example.com")
                    for i in range(11)
                ),
                caregiver("x9", email=" Pat@Example.com "),
                caregiver(
                    "y9",
                    email="pat@example.com",
                    phone_number="+1 (000) 555-0100",
                    agency_id="b",
                ),
                caregiver("z9", email="no address", phone_number="0005550100"),
                *(
                    caregiver(name, email="no address", phone_number="005550100")
                    for name in ("short9", "shorter9")
                ),
            ]
        },
        [
            *[
                ("eleven9", "eleven9", 1, 1),
                ("short9", "short9", 1, 1),
                ("shorter9", "shorter9", 1, 1),
            ],
            *[
                ("ten9", "ten0", 10, 1),
                ("x9", "x9", 3, 2),
                ("y9", "x9", 3, 2),
                ("z9", "x9", 3, 2),
            ],
        ],
        where="caregiver_id LIKE '%9'",
    ),
    "person_overtime": Example(
        {
            "caregivers": [caregiver(name, email="pat@example.com") for name in "xy"],
            "carelogs": [
                *make_weekly_visits("x", 0, 20, 40, 41, 50),
                *make_weekly_visits("y", 0, 20, 0.5, None),
            ],
        },
        [
            ("x", date(2024, 1, 8), 2, 40.5, 0.5, True),
            ("x", date(2024, 1, 15), 2, 41.0, 1.0, False),
        ],
    ),
    "split_visit_totals": Example(
        {
            "carelogs": [
                *[
                    make_visit(
                        "root", "x", offset_from_monday(1), 2, parent_id="absent"
                    ),
                    make_visit(
                        "child", "y", offset_from_monday(2), None, parent_id="root"
                    ),
                ],
                *[
                    make_visit(
                        "grandchild",
                        "x",
                        offset_from_monday(0),
                        -0.5,
                        parent_id="child",
                    ),
                    make_visit("alone", "x", split=True),
                ],
                *[
                    make_visit("loop", "x", parent_id="loop"),
                    make_visit("into the loop", "x", parent_id="loop"),
                ],
            ]
        },
        [("root", 3, 2, 2, MONDAY, offset_from_monday(2, 1), 1.5)],
    ),
    "export_drift": Example(
        {
            "carelogs": [
                *[
                    make_visit("old", "x", offset_from_monday(0, 9), status=1),
                    make_visit("older", "x", offset_from_monday(-1, 9), status=1),
                ],
                *[
                    make_visit("just recent", "x", offset_from_monday(1, 8)),
                    make_visit("latest", "x", offset_from_monday(14, 9), status=1),
                ],
            ],
            "carelogs_raw": with_row_numbers(
                [
                    *[visit_record("v", "x", status="1"), visit_record("v", "x")],
                    visit_record("w", "x", agency_id=None),
                    visit_record("dropped", "x", end_datetime="", **SECOND),
                ]
            ),
        },
        [
            (EXPORT_DATES[0], "", 1, 0, "high", None, None, None),
            (EXPORT_DATES[0], "a", 1, 2, "normal", 0.25, 0.0, 0.75),
            (EXPORT_DATES[1], "a", 0, 2, "silent", None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        tables, _, columns, where = EXAMPLES[name]
        return rows_of(
            plans.get_catalog()[name](
                spark, write_data_folder(root / name, **tables)
            ).filter(where),
            *columns,
        )

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_plans}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
