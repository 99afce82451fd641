"""The sample tables, changed so that a single value holds a third of the rows of every key that jobs go by."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import run_sql

FILES_PER_TABLE = 8


def _override_in_hash_bucket(nth: int, row_id: str, **values: str) -> str:
    return ", ".join(
        f"if(hash({row_id}) % 3 = {nth}, {value}, {name}) AS {name}"
        for name, value in values.items()
    )


_HOT_CAREGIVER_SQL = "(SELECT mode(caregiver_id) FROM carelogs)"
_HOT_AGENCY_SQL = "(SELECT mode(agency_id) FROM carelogs)"
_HOT_ROOT_SQL = "(SELECT min(carelog_id) FROM carelogs WHERE parent_id IS NULL AND hash(carelog_id) % 3 = 2)"

# The address, the number and the note are made up for the tests.
SKEW_OVERRIDES = {
    "caregivers": [
        _override_in_hash_bucket(
            0,
            "profile_id",
            agency_id=_HOT_AGENCY_SQL,
            birthday_date="DATE '1900-01-01'",
        ),
        _override_in_hash_bucket(
            1, "profile_id", email="'none@example.com'", phone_number="'000 555 0100'"
        ),
    ],
    "carelogs": [
        _override_in_hash_bucket(
            0,
            "carelog_id",
            caregiver_id=_HOT_CAREGIVER_SQL,
            agency_id=_HOT_AGENCY_SQL,
            documentation="'All was well today.'",
        ),
        _override_in_hash_bucket(
            0,
            "carelog_id",
            start_datetime="TIMESTAMP '2025-02-10 08:00'",
            end_datetime="TIMESTAMP '2025-02-11 08:00'",
            clock_in_actual_datetime="TIMESTAMP '2025-02-10 09:00' + to_microseconds((hash(carelog_id) >> 44)::INT)",
            clock_out_actual_datetime="TIMESTAMP '2025-02-11 08:30'",
        ),
        _override_in_hash_bucket(1, "carelog_id", parent_id=_HOT_ROOT_SQL),
    ],
    "caregivers_raw": [
        _override_in_hash_bucket(
            0, "row_no", profile_id="'repeated'", export_date="DATE '2025-04-28'"
        ),
        _override_in_hash_bucket(
            1,
            "row_no",
            caregiver_id="'contested'",
            agency_id=_HOT_AGENCY_SQL,
            export_date="DATE '2025-04-28'",
        ),
    ],
    "carelogs_raw": [
        _override_in_hash_bucket(
            0, "row_no", carelog_id="'repeated'", export_date="DATE '2025-03-17'"
        ),
        _override_in_hash_bucket(
            1, "row_no", caregiver_id=_HOT_CAREGIVER_SQL, agency_id=_HOT_AGENCY_SQL
        ),
    ],
    "csv_uploads": [],
}


def write_skewed_folder(folder: Path, sample: str) -> str:
    """Deal each table to several files, because a hot partition is split along the tasks that fed it."""
    for name, changes in SKEW_OVERRIDES.items():
        query = f"SELECT * FROM {name}"
        for change in changes:
            query = f"SELECT * REPLACE ({change}) FROM ({query})"
        rows = run_sql(query, sample)
        (folder / f"{name}.parquet").mkdir()
        for nth in range(FILES_PER_TABLE):
            share = rows.take(list(range(nth, rows.num_rows, FILES_PER_TABLE)))
            pq.write_table(share, folder / f"{name}.parquet" / f"{nth}.parquet")
    return str(folder)
