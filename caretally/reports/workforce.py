"""Workforce reports: tenant rollups, hiring, retention, idle caregivers, workload and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    grouping,
    lit,
    lower,
    trim,
    trunc,
    when,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    exact_sum,
    micros_to_hours,
    rounded_percent,
    rounded_ratio,
)
from caretally.operators.intervals import compute_daily_peaks
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver_week,
    to_clocked_spans,
    with_duration,
    with_identity,
)
from caretally.reports.documentation import documentation_grade, note_aggregates


def franchisor_rollup(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Roll up headcount, visits and hours per agency, per franchisor and overall, attributed to the caregiver's tenant."""
    caregiver_totals = (
        with_duration(visits)
        .groupBy("caregiver_id")
        .agg(
            count("*").alias("visits"),
            count_if(visit.is_completed()).alias("completed_visits"),
            exact_sum("duration").alias("worked"),
        )
    )
    agency_totals = (
        caregivers.join(caregiver_totals, "caregiver_id", "left")
        .groupBy("franchisor_id", "agency_id")
        .agg(
            count("*").alias("profiles"),
            count("visits").alias("working_caregivers"),
            *[
                F.sum(name).alias(name)
                for name in ("visits", "completed_visits", "worked")
            ],
        )
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in agency_totals.columns[2:]
    ]
    level = when(grouping("agency_id") == 0, "agency").otherwise("franchisor")
    tenant_groups = agency_totals.groupingSets(
        [["franchisor_id", "agency_id"], ["franchisor_id"]],
        "franchisor_id",
        "agency_id",
    )
    # Aggregate the grand total separately, because grouping sets return no total row for empty input.
    grand_total = agency_totals.agg(lit("all").alias("level"), *sum_exprs)
    return (
        tenant_groups.agg(level.alias("level"), *sum_exprs)
        .unionByName(grand_total, allowMissingColumns=True)
        .select(
            "level",
            *agency_totals.columns[:-1],
            micros_to_hours(col("worked")).alias("hours"),
        )
    )


def caregiver_scorecard(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Compute the key metric of five standard reports for every caregiver with visits, in a single scan."""
    weeks = aggregate_by_caregiver_week(
        visits.withColumn(
            "valid_duration", when(visit.is_valid(), visit.actual_duration())
        ),
        count_if(visit.is_completed()).alias("completed"),
        count("valid_duration").alias("valid"),
        exact_sum("valid_duration").alias("valid_duration"),
        *visit.issue_counts(),
        *note_aggregates(),
    ).withColumn("overtime", visit.overtime(col("worked")))
    totals = weeks.groupBy("caregiver_id").agg(
        *[F.sum(name).alias(name) for name in weeks.columns[2:]]
    )
    return with_identity(
        totals.withColumnRenamed("visits", "total_visits"), caregivers
    ).select(
        *IDENTITY_COLUMNS,
        "total_visits",
        rounded_percent(col("completed"), col("total_visits")).alias(
            "completion_rate_percent"
        ),
        rounded_percent(visit.total_issues(), col("total_visits")).alias(
            "reliability_issue_rate_percent"
        ),
        rounded_ratio(col("valid_duration"), col("valid"), MICROS_PER_MINUTE).alias(
            "avg_actual_duration_minutes"
        ),
        documentation_grade().alias("documentation_quality_category"),
        rounded_ratio(col("overtime"), unit=MICROS_PER_HOUR).alias(
            "total_overtime_hours"
        ),
    )


def idle_caregivers(
    visits: DataFrame, caregivers: DataFrame, idle_after_days: int = 28
) -> DataFrame:
    """Return active caregivers who never clocked in, or last did so at least `idle_after_days` before the latest visit."""
    report_date = visits.agg(F.max(visit.START).cast("date")).scalar()
    last_worked = (
        visits.filter(~visit.is_missed())
        .groupBy("caregiver_id")
        .agg(F.max(visit.START).cast("date").alias("last_worked"))
    )
    return (
        caregivers.filter(col("status") == "active")
        .join(last_worked, "caregiver_id", "left")
        .select(
            "caregiver_id",
            "agency_id",
            "last_worked",
            datediff(report_date, "last_worked").alias("idle_days"),
        )
        .filter(col("last_worked").isNull() | (col("idle_days") >= idle_after_days))
    )


def applicant_funnel(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Count profiles per agency and hiring stage, including how many applied, were onboarded and have worked."""
    normalized_status = lower(trim("applicant_status"))
    stage = when(~normalized_status.isin("", "none"), normalized_status).otherwise(
        "unknown"
    )
    working_caregivers = (
        visits.filter(~visit.is_missed())
        .select("caregiver_id")
        .distinct()
        .withColumn("has_worked", lit(True))
    )
    return (
        caregivers.join(working_caregivers, "caregiver_id", "left")
        .groupBy("agency_id", stage.alias("stage"))
        .agg(
            count("*").alias("profiles"),
            count_if("applicant").alias("applicants"),
            count("onboarding_date").alias("onboarded"),
            count("has_worked").alias("worked"),
        )
        .withColumn(
            "share_of_agency",
            col("profiles") / F.sum("profiles").over(Window.partitionBy("agency_id")),
        )
    )


def onboarding_retention(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Return the share of each monthly onboarding cohort that clocks in during the cohort month and each later month."""
    cohort_members = caregivers.filter(col("onboarding_date").isNotNull()).select(
        "caregiver_id",
        trunc(col("onboarding_date").cast("date"), "month").alias("cohort_month"),
    )
    months_worked = visits.filter(~visit.is_missed()).select(
        "caregiver_id", visit.visit_month().alias("month")
    )
    return (
        months_worked.distinct()
        .join(cohort_members, "caregiver_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("working_caregivers"))
        .join(
            cohort_members.groupBy("cohort_month").agg(count("*").alias("cohort_size")),
            "cohort_month",
        )
        .select(
            "cohort_month",
            expr(
                "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since"
            ),
            "cohort_size",
            "working_caregivers",
            (col("working_caregivers") / col("cohort_size")).alias("retention_rate"),
        )
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent visits per booking agency and day, and when the peak is first reached."""
    peaks = compute_daily_peaks(
        to_clocked_spans(visits, "agency_id", "carelog_id"), ["agency_id"], "carelog_id"
    )
    return peaks.withColumnsRenamed({"day": "visit_day", "peak": "peak_visits"})
