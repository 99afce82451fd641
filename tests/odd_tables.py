"""Generators for small test tables with many edge cases.

All names, addresses, numbers and notes are synthetic, and the text is intentionally corrupted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from caretally.schema import CAREGIVERS, CARELOGS, Table
from tests.support import EXPORT_DATES, caregiver, caregiver_record, visit_record

AGENCIES = ["a", "a", "a", "A", "a ", "", "007", "7", "x/y=%41", "é" * 255]
CAREGIVER_IDS = [
    "shared",
    "",
    "c1",
    "C1",
    "c1 ",
    "\N{GRINNING FACE}",
    "\N{REPLACEMENT CHARACTER}",
]
CAREGIVER_IDS += [f"c{i}" for i in range(2, 70)]
NAMES = [
    "Ann",
    "ANN",
    " Ann ",
    "Anne",
    "An",
    "Änn",
    "Nan",
    "A",
    "\N{GRINNING FACE}nn",
    "",
    " ",
    None,
]
NOTES = [
    None,
    "",
    "   ",
    "\t",
    "ok",
    " 123456789 ",
    "ten chars.",
    "Client  was\tcalm today.",
    "client was calm TODAY.",
    "Care Provided provided,\r\nmeals completed completed",
    'said "fine", <br> & left\\',
    "uncompleted completed. done. Done",
    "très TRÈS bien bien bien a\N{NO-BREAK SPACE}a",
    "\N{DESERET CAPITAL LETTER LONG I}b \N{DESERET SMALL LETTER LONG I}b b",
    "\N{GRINNING FACE}" * 1000,
    "x" * 1001,
]
VALID_TIMES = [
    "2025-03-09 02:30",
    "2024-11-03T01:30:00",
    "2025-03-10",
    "2025-03-10T08:00:00.999999999Z",
    "2025-03-02 23:59:59.5-18:00",
    "2025-03-03T00:30+05:30",
    "2024-02-29 12:00:00",
    "1969-12-31 23:59:59.9999",
]
MISSING_TIMES = ["", " ", "\N{NO-BREAK SPACE}\t", "None", None]
INVALID_TIMES = [
    "2025-02-29",
    "0000-01-01",
    "2025-03-10 24:00",
    "2025-03-10 08:00:60",
    "2025-03-10T08:00+18:01",
    "2025-03-10Z",
    "2025-03-10 08:00\n",
    " 2025-03-10",
    "2025-3-1",
    "03/10/2025",
    "03/10/2025 08:15",
    "02/30/2025",
    "10:00:00",
    "none",
]
VALID_INTEGERS = [
    "",
    "0",
    "00",
    "2",
    "2.0",
    "-1",
    "+5",
    " 12abc",
    "\N{EM SPACE}7",
    "1e3",
    "-2147483648",
    None,
]
INVALID_INTEGERS = [
    "None",
    " ",
    "-",
    ".5",
    "2147483648",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
FLAGS = ["True", "False", "true", "FALSE", " True", "1", "", None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "caregivers": [
            _make_stored_caregiver(random, caregiver_id)
            for caregiver_id in CAREGIVER_IDS
        ],
        "carelogs": [_make_stored_visit(random, i) for i in range(900)],
        "caregivers_raw": _make_exports(
            random, _make_caregiver_record, dirty_exports={2}
        ),
        "carelogs_raw": _make_exports(random, _make_visit_record, dirty_exports={1, 2}),
        "csv_uploads": [_make_upload(random, file_id) for file_id in range(0, 120, 2)],
    }


def _make_stored_caregiver(random: Random, caregiver_id: str) -> dict:
    return caregiver(
        caregiver_id,
        franchisor_id=random.choice(["f", "g", ""]),
        agency_id=random.choice(AGENCIES),
        first_name=random.choice(NAMES),
        last_name=random.choice(["Lee", "Lee", "Le", "lee ", "Leigh", "e" * 255, None]),
        email=random.choice(
            [
                f" P{random.randrange(12)}@example.com",
                "none@example.com",
                "no address",
                None,
            ]
        ),
        phone_number=random.choice(
            [
                f"+1 (000) 555-01{random.randrange(10, 40)}",
                f"00055501{random.randrange(10, 40)}",
                "12",
            ]
        ),
        applicant=random.choice([True, False, None]),
        birthday_date=random.choice(
            [date(1900, 1, 1), date(1900, 1, 1), date(1990, 5, 1), None]
        ),
        onboarding_date=random.choice(
            [datetime(2024, 12, 31, 23, 59), datetime(2025, 3, 20), None]
        ),
        applicant_status=random.choice(["Hired", " hired ", "None", "", "\tNew", None]),
        status=random.choice(["active", "active", "active ", "Active", "", None]),
    )


def _make_stored_visit(random: Random, index: int) -> dict:
    base_date = random.choice(
        [datetime(2024, 11, 3), datetime(2024, 12, 22), datetime(2025, 2, 23)]
    )
    start = base_date + timedelta(
        days=random.choice([0, 1, 7, 8, 14, 15]), minutes=30 * random.randrange(48)
    )
    end = start + timedelta(hours=random.choice([-1, 0, 1, 2, 8, 8, 24]))
    jitter = timedelta(microseconds=random.choice([0, 0, 0, 1, 1000, 300_000]))
    clock_in = (
        start + timedelta(minutes=random.choice([-5, 0, 0, 30, 45, 600])) + jitter
    )
    hours = random.choice(
        [-50, -1, 0, 0.005, 0.5, 1, 2, 8, 8, 10, 20, 40, 400 * (index < 9)]
    )
    clock_out = clock_in + timedelta(hours=hours)
    parent_ids = [None] * 8 + [
        f"v{index - 1}",
        f"v{index}",
        f"v{index + 1}",
        "v200",
        "absent",
        "",
    ]
    return {
        "franchisor_id": random.choice(["f", "g", ""]),
        "agency_id": random.choice(AGENCIES),
        "carelog_id": f"v{index}",
        "caregiver_id": random.choice(
            [
                "shared",
                random.choice(CAREGIVER_IDS[:8]),
                random.choice([*CAREGIVER_IDS[:50], "unknown", "new3"]),
            ]
        ),
        "parent_id": (
            f"v{index - 1}" if 100 < index < 140 else random.choice(parent_ids)
        ),
        "start_datetime": start,
        "end_datetime": end,
        "clock_in_actual_datetime": random.choice([clock_in] * 9 + [None]),
        "clock_out_actual_datetime": random.choice(
            [clock_out, clock_out - jitter] * 5 + [None]
        ),
        "clock_in_method": random.choice([0, 1, None]),
        "clock_out_method": random.choice([0, 1, None]),
        "status": random.choice([2, 2, 2, 0, -1, None]),
        "split": random.choice([True, False, None]),
        "documentation": random.choice(NOTES),
    }


def _make_exports(random: Random, make_record, dirty_exports: set[int]) -> list[dict]:
    """Generate records for five exports, with row numbers that are independent of the export date."""
    row_numbers = random.sample(range(10_000), 300)
    return [
        make_record(random, i % 5 in dirty_exports)
        | {"row_no": row_number, "export_date": EXPORT_DATES[i % 5]}
        for i, row_number in enumerate(row_numbers)
    ]


def _random_time(random: Random) -> str | None:
    return random.choice(
        random.choices([VALID_TIMES, MISSING_TIMES, INVALID_TIMES], [85, 8, 7])[0]
    )


def _make_caregiver_record(random: Random, dirty: bool) -> dict:
    caregiver_id = random.choice(
        [random.choice(CAREGIVER_IDS[:9]), f"new{random.randrange(60)}"]
    )
    record = caregiver_record(
        f"p-{caregiver_id}",
        caregiver_id,
        agency_id=random.choice(AGENCIES),
        first_name=random.choice(NAMES),
        last_name=random.choice(["None", "\N{GRINNING FACE}" * 255, "Lee" + " " * 300]),
        gender=random.choice(["F", "", "x" * 50 + "  "]),
        applicant=random.choice(FLAGS),
        birthday_date=_random_time(random),
        onboarding_date=_random_time(random),
        location_name=random.choice(["None", "none", "", "North, Annex"]),
        locations_id=random.choice(VALID_INTEGERS),
        applicant_status=random.choice(["", "Hired", None]),
        status=random.choice(["active", "", None]),
    )
    if random.random() < 0.06:
        record["profile_id"] = record["caregiver_id"] = random.choice(
            ["  ", "k" * 255, "k" * 255 + " "]
        )
    faults = {
        "profile_id": [
            None,
            "",
            f"other{random.randrange(9)}",
            f"other{random.randrange(9)}",
        ],
        "caregiver_id": [None, " ", "contested", "contested", "c2"],
        "agency_id": [None],
        "gender": ["x" * 51, "x" * 50 + "\t"],
        "locations_id": INVALID_INTEGERS,
    }
    return _inject_faults(random, record, faults) if dirty else record


def _make_visit_record(random: Random, dirty: bool) -> dict:
    carelog_ids = [
        f"v{random.randrange(30)}",
        f"w{random.randrange(90)}",
        f"w{random.randrange(90)}",
    ]
    record = visit_record(
        random.choice(carelog_ids * 6 + ["", " ", "w1 ", "k" * 255, "k" * 255 + " "]),
        random.choice(CAREGIVER_IDS[:9]),
        agency_id=random.choice(AGENCIES),
        parent_id=random.choice(["", "None", "0", "v1", None]),
        split=random.choice(FLAGS),
        documentation=random.choice([*NOTES, "None", "\r", '"', '",\n"', "#\0"]),
        **{field.name: _random_time(random) for field in CARELOGS.times},
        **{field.name: random.choice(VALID_INTEGERS) for field in CARELOGS.integers},
    )
    faults = {
        "carelog_id": [None, "k" * 256],
        "caregiver_id": [
            None,
            "unknown",
            *[f"new{random.randrange(60)}" for _ in range(9)],
        ],
        "agency_id": [None],
        "status": INVALID_INTEGERS,
    }
    return _inject_faults(random, record, faults) if dirty else record


def _inject_faults(random: Random, record: dict, faults: dict[str, list]) -> dict:
    if random.random() < 0.03:
        return {name: random.choice(["", " ", None]) for name in record}
    fault_rates = {name: 0.4 if name == "caregiver_id" else 0.1 for name in faults}
    return record | {
        name: random.choice(values)
        for name, values in faults.items()
        if random.random() < fault_rates[name]
    }


def _make_upload(random: Random, file_id: int) -> dict:
    table, make_record = random.choice(
        [(CAREGIVERS, _make_caregiver_record), (CARELOGS, _make_visit_record)]
    )
    content = generate_csv_text(
        random,
        table,
        [make_record(random, dirty=True) for _ in range(random.randrange(8))],
    )
    malformed_variants = [
        "",
        "\n \n",
        content + '"cut off',
        content + '"a"b',
        content + "," * 30 + "x",
    ]
    content = random.choice([content] * 12 + malformed_variants)
    return {
        "file_id": file_id,
        "kind": random.choice([table.name] * 15 + ["invoices"]),
        "content": content,
    }


def generate_csv_text(random: Random, table: Table, records: list[dict]) -> str:
    """Generate CSV text with shuffled columns, mixed line endings and quoting, and some blank or truncated records."""
    header = random.sample(table.columns, len(table.columns) - (random.random() < 0.2))
    header += random.choice([[]] * 5 + [["two\nlines"], ["Status"], [""], ["status"]])

    def format_row(values: list[str]) -> str:
        def format_field(value: str) -> str:
            needs_quotes = (
                value.startswith('"')
                or any(char in value for char in ",\r\n")
                or random.random() < 0.1
            )
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        blank_record = random.choice([""] * 9 + ["\n", ',"", \t\r\n', '"\n"\n'])
        return (
            blank_record
            + ",".join(map(format_field, values))
            + random.choice(["\n", "\n", "\r\n", "\r"])
        )

    rows = [
        [record.get(name) or "" for name in header][: random.choice([99] * 9 + [12])]
        for record in records
    ]
    text = random.choice(["", "\N{BYTE ORDER MARK}"]) + "".join(
        map(format_row, [header, *rows])
    )
    return random.choice([text, text.rstrip("\r\n")])
