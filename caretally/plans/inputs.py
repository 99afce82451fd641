"""Plans that read, clean and validate raw input before it is loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretally.loading.common import create_scratch_store
from caretally.loading.uploads import read_uploads
from caretally.operators.cleaning import LENIENT_RULES, CleaningRules, clean_records
from caretally.operators.rows import union_all
from caretally.quality import drift, exports, values
from caretally.schema import CAREGIVERS, CARELOGS, Table
from caretally.sources.csv_uploads import summarize_file_validation, parse_uploads
from caretally.sources.tables import DataFolder

SOURCE_ZONE = "America/New_York"


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploaded CSV files cannot be parsed, and why."""
    return summarize_file_validation(parse_uploads(DataFolder(spark, data_dir).uploads))


def csv_read_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw string records from all parseable caregiver uploads."""
    return read_uploads(
        create_scratch_store(spark), DataFolder(spark, data_dir).uploads, CAREGIVERS
    )


def csv_read_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw string records from all parseable visit uploads."""
    return read_uploads(
        create_scratch_store(spark), DataFolder(spark, data_dir).uploads, CARELOGS
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, placeholder and distinct values for every column of every export."""
    return _check_both_tables(DataFolder(spark, data_dir), values.column_profile)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every exported date field to UTC and classify it as missing, valid or invalid."""
    return _check_both_tables(DataFolder(spark, data_dir), values.timestamp_outcomes)


def parse_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every exported integer field and classify it as missing, valid, truncated or invalid."""
    return _check_both_tables(DataFolder(spark, data_dir), values.integer_outcomes)


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every exported boolean flag and classify it as missing, valid, wrongly cased or invalid."""
    return _check_both_tables(DataFolder(spark, data_dir), values.flag_outcomes)


def nulled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each raw value that cleaning silently converts to null."""
    return _check_both_tables(DataFolder(spark, data_dir), values.nulled_values)


def clean_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported caregivers to typed rows, dropping those with an invalid date."""
    return clean_records(
        DataFolder(spark, data_dir).exported(CAREGIVERS), CAREGIVERS
    ).drop("export_date")


def clean_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported visits to typed rows, dropping those with an invalid timestamp or no schedule."""
    return clean_records(DataFolder(spark, data_dir).exported(CARELOGS), CARELOGS).drop(
        "export_date"
    )


def clean_caregivers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean exported caregivers with the lenient rules, which keep every row."""
    cleaned = clean_records(
        DataFolder(spark, data_dir).exported(CAREGIVERS), CAREGIVERS, LENIENT_RULES
    )
    return cleaned.drop("export_date", "bad_integer")


def clean_carelogs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean exported visits with the lenient rules, which drop fewer rows."""
    return clean_records(
        DataFolder(spark, data_dir).exported(CARELOGS), CARELOGS, LENIENT_RULES
    ).drop("export_date", "bad_integer")


def local_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported visit timestamps to UTC, treating timezone-naive values as New York time."""
    cleaned = clean_records(
        DataFolder(spark, data_dir).exported(CARELOGS),
        CARELOGS,
        CleaningRules(source_zone=SOURCE_ZONE),
    )
    return cleaned.select(
        "row_no", CARELOGS.key, *[field.name for field in CARELOGS.times]
    )


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that cleaning drops, with the reason and offending value."""
    return _check_both_tables(DataFolder(spark, data_dir), exports.dropped_rows)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that violates a not-null, length or integer constraint."""
    return _check_both_tables(DataFolder(spark, data_dir), exports.column_violations)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within an export and report which record deduplication keeps."""
    return _check_both_tables(DataFolder(spark, data_dir), exports.duplicate_keys)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported visits that would be inserted into the store."""
    data = DataFolder(spark, data_dir)
    return exports.select_rows_to_insert(data.exported(CARELOGS), data.visits, CARELOGS)


def caregiver_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new profiles whose caregiver_id conflicts with another profile's."""
    data = DataFolder(spark, data_dir)
    return exports.caregiver_id_clashes(data.exported(CAREGIVERS), data.caregivers)


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new visits that have no matching caregiver at ingestion time."""
    data = DataFolder(spark, data_dir)
    return exports.orphan_visits(
        data.exported(CARELOGS), data.exported(CAREGIVERS), data.visits, data.caregivers
    )


def skipped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-exported visits whose updates an insert-only load ignores."""
    data = DataFolder(spark, data_dir)
    return exports.skipped_corrections(data.exported(CARELOGS), data.visits, CARELOGS)


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in volume, codes and hours between each agency's visit exports and its stored history."""
    data = DataFolder(spark, data_dir)
    return drift.export_drift(data.exported(CARELOGS), data.visits)


def _check_both_tables(
    data: DataFolder, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return union_all(
        check(records, table).select(lit(table.name).alias("table_name"), "*")
        for table, records in data.exports.items()
    )
