"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caretally.operators.rows import create_small_df
from caretally.schema import CAREGIVERS, CARELOGS, Table
from caretally.sources.tables import UPLOADS_SCHEMA

SCHEMAS = {
    "caregivers": CAREGIVERS.schema,
    "carelogs": CARELOGS.schema,
    "caregivers_raw": CAREGIVERS.export_schema,
    "carelogs_raw": CARELOGS.export_schema,
    "csv_uploads": UPLOADS_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
MONDAY = datetime(2024, 1, 1)
EXPORT_DATES = [date(2025, 3, 17) + timedelta(weeks=2 * i) for i in range(5)]


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def caregiver(caregiver_id: str, **values) -> dict:
    ids = {
        "franchisor_id": "f",
        "agency_id": "a",
        "profile_id": f"p-{caregiver_id}",
        "caregiver_id": caregiver_id,
    }
    return ids | values


def make_visit(
    carelog_id: str,
    caregiver_id: str,
    start: datetime = MONDAY,
    hours: float | None = 1,
    **values,
) -> dict:
    """Build a visit clocked in on time and lasting `hours`, or a missed visit if `hours` is None."""
    return {
        "franchisor_id": "f",
        "agency_id": "a",
        "carelog_id": carelog_id,
        "caregiver_id": caregiver_id,
        "start_datetime": start,
        "end_datetime": start + timedelta(hours=1),
        "clock_in_actual_datetime": None if hours is None else start,
        "clock_out_actual_datetime": (
            None if hours is None else start + timedelta(hours=hours)
        ),
    } | values


def caregiver_record(
    profile_id: str | None, caregiver_id: str | None, **values
) -> dict:
    ids = {
        "franchisor_id": "f",
        "agency_id": "a",
        "profile_id": profile_id,
        "caregiver_id": caregiver_id,
    }
    return dict.fromkeys(CAREGIVERS.columns, "") | ids | values


def visit_record(carelog_id: str | None, caregiver_id: str | None, **values) -> dict:
    ids = {
        "franchisor_id": "f",
        "agency_id": "a",
        "carelog_id": carelog_id,
        "caregiver_id": caregiver_id,
    }
    schedule = {
        "start_datetime": "2025-03-10 08:00:00",
        "end_datetime": "2025-03-10 10:00:00",
    }
    return dict.fromkeys(CARELOGS.columns, "") | ids | schedule | values


def with_row_numbers(records: Iterable[Mapping]) -> list[dict]:
    """Add a 1-based row_no in input order, defaulting export_date to the first export date."""
    return [
        {"row_no": i, "export_date": EXPORT_DATES[0], **record}
        for i, record in enumerate(records, 1)
    ]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(
        spark,
        [[row.get(name) for name in _to_arrow_schema(schema).names] for row in rows],
        schema,
    )


def exported(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    return create_df(spark, table.export_schema, with_row_numbers(records))


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), _to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, result.select(*columns or result.columns).collect()), key=_sort_key
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def diff_results(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> str | None:
    """Describe the first schema or row mismatch between two results, or return None if they match."""
    if _schema_signature(actual) != _schema_signature(expected):
        return f"columns {_schema_signature(actual)} instead of {_schema_signature(expected)}"
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            return f"{actual_row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    )


def _to_arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )


def _schema_signature(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {field.type}".replace("large_", "") for field in table.schema
    ]


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
