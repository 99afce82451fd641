"""Checks for stored rows that distort reports: constraint violations, suspicious or copied times and tenant mismatches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import MICROS_PER_HOUR, elapsed_micros
from caretally.functions.text import exceeds_max_length
from caretally.operators.integrity import find_unknown_caregivers
from caretally.operators.intervals import count_overlaps
from caretally.operators.rows import explode_matching_labels, union_all
from caretally.reports.common import to_clocked_spans
from caretally.schema import CAREGIVERS, CARELOGS, Table


def store_integrity(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Count the stored rows that violate each constraint, per table, `rule` and column.

    Loads keep all counts at 0, but Parquet does not enforce constraints, so check existing tables before using them.
    """
    return union_all(
        result.select(
            lit(table.name).alias("table_name"), "rule", "column_name", "violations"
        )
        for table, df in ((CAREGIVERS, caregivers), (CARELOGS, visits))
        for result in (
            _check_column_constraints(df, table),
            *_check_key_constraints(df, table, caregivers),
        )
    )


def _check_column_constraints(df: DataFrame, table: Table) -> DataFrame:
    conditions = {
        ("not_null", field.name): isnull(field.name)
        for field in table.fields
        if field.required
    }
    conditions |= {
        ("length", field.name): exceeds_max_length(field.name, field.limit)
        for field in table.fields
        if field.limit
    }
    counts = [
        struct(*_build_check_result(*constraint, count_if(condition)))
        for constraint, condition in conditions.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _check_key_constraints(
    df: DataFrame, table: Table, caregivers: DataFrame
) -> Iterator[DataFrame]:
    for column in filter(None, (table.key, table.unique)):
        duplicates = (
            df.groupBy(column)
            .agg(count(column).alias("copies"))
            .filter(col("copies") > 1)
        )
        yield duplicates.agg(*_build_check_result("unique", column, F.sum("copies")))
    if table.parent:
        orphans = df.join(find_unknown_caregivers(df, caregivers), "caregiver_id")
        yield orphans.agg(*_build_check_result("known", "caregiver_id", count("*")))


def _build_check_result(rule: str, column: str, violations: Column) -> list[Column]:
    return [
        lit(rule).alias("rule"),
        lit(column).alias("column_name"),
        zeroifnull(violations).alias("violations"),
    ]


def visit_time_audit(visits: DataFrame, max_overrun_hours: int = 12) -> DataFrame:
    """Flag invalid or suspicious timestamps, returning one row per visit and finding."""
    start, end, clock_in, clock_out = map(
        col, (visit.START, visit.END, visit.CLOCK_IN, visit.CLOCK_OUT)
    )
    findings = {
        "schedule_not_positive": end <= start,
        "no_clock_out": clock_in.isNotNull() & clock_out.isNull(),
        "no_clock_in": clock_in.isNull() & clock_out.isNotNull(),
        "duration_not_positive": clock_out <= clock_in,
        "clock_in_after_end": clock_in > end,
        "clock_left_running": elapsed_micros(visit.END, visit.CLOCK_OUT)
        > max_overrun_hours * MICROS_PER_HOUR,
    }
    return explode_matching_labels(visits, "finding", findings).select(
        "carelog_id", "finding", "caregiver_id", "agency_id"
    )


def clock_method_audit(visits: DataFrame) -> DataFrame:
    """Summarize completed visits by booking agency and clock method, to identify methods that copy the scheduled times."""
    return (
        visits.filter(visit.is_completed())
        .groupBy("agency_id", "clock_in_method", "clock_out_method")
        .agg(
            count("*").alias("visits"),
            (
                count("*") / F.sum(count("*")).over(Window.partitionBy("agency_id"))
            ).alias("share_of_agency"),
            count_if(visit.clock_times_match_schedule()).alias("exactly_on_schedule"),
            count_if(~visit.is_valid()).alias("inconsistent_visits"),
        )
    )


def tenant_mismatches(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Return visits whose agency or franchisor differs from the caregiver's, to which reports attribute them."""

    def prefix_tenant_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("agency_id", "franchisor_id")}
        )

    agency_differs = col("visit_agency_id") != col("caregiver_agency_id")
    franchisor_differs = col("visit_franchisor_id") != col("caregiver_franchisor_id")
    mismatch = (
        when(~franchisor_differs, "agency")
        .when(~agency_differs, "franchisor")
        .otherwise("both")
    )
    return (
        prefix_tenant_columns(visits, "visit")
        .join(prefix_tenant_columns(caregivers, "caregiver"), "caregiver_id")
        .filter(agency_differs | franchisor_differs)
        .select(
            "carelog_id",
            "caregiver_id",
            "visit_agency_id",
            "caregiver_agency_id",
            "visit_franchisor_id",
            "caregiver_franchisor_id",
            mismatch.alias("mismatch"),
        )
    )


def overlapping_visits(visits: DataFrame) -> DataFrame:
    """Return visits whose clock times overlap other visits by the same caregiver, with the overlap count."""
    counts = count_overlaps(
        to_clocked_spans(visits, "carelog_id", "caregiver_id"),
        ["caregiver_id"],
        "carelog_id",
    )
    return counts.filter(col("overlaps") > 0).withColumnRenamed(
        "overlaps", "overlapping_visits"
    )
