"""Visit duration statistics and outlier reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    exact_sum,
    micros_to_hours,
    micros_to_minutes,
    rounded_ratio,
)
from caretally.operators.integrity import drop_orphan_visits
from caretally.operators.percentiles import compute_distribution, percentiles_per_group
from caretally.operators.rows import sort_computed
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver,
    valid_visits,
    with_duration,
    with_identity,
)
from caretally.workspace import materialize


def duration_category(
    duration: Column, low: Column | int | None, high: Column | int | None
) -> Column:
    """Return the outlier label for a duration strictly below `low` or above `high`, and null otherwise."""
    return when(duration < low, "Significantly Shorter").when(
        duration > high, "Significantly Longer"
    )


def with_valid_duration(visits: DataFrame) -> DataFrame:
    """Add `duration`, which is null unless the visit is valid."""
    return visits.withColumn(
        "duration", when(visit.is_valid(), visit.actual_duration())
    )


def duration_aggregates() -> list[Column]:
    """Return the `completed_visits`, `valid` and `worked` (in microseconds) aggregates. Requires `with_valid_duration`."""
    return [
        count_if(visit.is_completed()).alias("completed_visits"),
        count("duration").alias("valid"),
        exact_sum("duration").alias("worked"),
    ]


def visit_duration(
    visits: DataFrame, caregivers: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return each caregiver's mean valid visit duration, with counts of visits with missing or inconsistent timestamps."""
    totals = aggregate_by_caregiver(
        with_valid_duration(visits), *duration_aggregates(), totals=totals
    ).filter(col("valid") > 0)
    return (
        with_identity(totals, caregivers)
        .select(
            *IDENTITY_COLUMNS,
            "total_visits",
            col("valid").alias("valid_duration_visits"),
            rounded_ratio(col("worked"), col("valid"), MICROS_PER_MINUTE).alias(
                "avg_actual_duration_minutes"
            ),
            (col("total_visits") - col("completed_visits")).alias("missing_timestamps"),
            (col("completed_visits") - col("valid")).alias("inconsistent_timestamps"),
        )
        .transform(sort_computed, desc("avg_actual_duration_minutes"), "caregiver_id")
    )


def duration_outliers(
    visits: DataFrame, caregivers: DataFrame, low: int = 10, high: int = 90
) -> DataFrame:
    """Return valid visits outside the exact `low` and `high` duration percentiles of all valid visits, shortest first.

    Visits with an unknown caregiver count toward the percentiles and the mean but are excluded from the output.
    """
    durations = valid_visits(visits).select(
        "carelog_id", "caregiver_id", visit.START, "duration"
    )
    distribution = compute_distribution(durations, "duration", [low, high])
    lower_bound = distribution.ceilings.get(low)
    upper_bound = distribution.floors.get(high)
    outliers = durations.filter(~col("duration").between(lower_bound, upper_bound))
    return (
        with_identity(outliers, caregivers)
        .select(
            "carelog_id",
            "caregiver_name",
            "agency_id",
            rounded_ratio(col("duration"), unit=MICROS_PER_MINUTE).alias(
                "actual_duration_minutes"
            ),
            duration_category(col("duration"), lower_bound, upper_bound).alias(
                "duration_category"
            ),
            visit.START,
            rounded_ratio(
                lit(Decimal(distribution.total)), distribution.count, MICROS_PER_MINUTE
            ).alias("system_avg_duration"),
        )
        .transform(sort_computed, "actual_duration_minutes", "carelog_id")
    )


def agency_duration_outliers(
    visits: DataFrame, caregivers: DataFrame, low: int = 10, high: int = 90
) -> DataFrame:
    """Return valid visits outside the exact duration percentiles of their caregiver's agency.

    Live-in and hourly agencies differ so much that global cutoffs mostly reflect agency type rather than true outliers.
    """
    durations = with_identity(
        valid_visits(visits).select("carelog_id", "caregiver_id", "duration"),
        caregivers,
    )
    durations = materialize(
        durations.select("carelog_id", "agency_id", "duration"), "agency-durations"
    )
    cutoffs = materialize(
        percentiles_per_group(durations, ["agency_id"], "duration", [low, high]),
        "agency-cutoffs",
    )
    category = duration_category(
        col("duration"), col(f"p{low}_ceiling"), col(f"p{high}_floor")
    )
    return (
        durations.join(cutoffs, "agency_id")
        .select(
            "carelog_id",
            "agency_id",
            micros_to_minutes(col("duration")).alias("duration_minutes"),
            category.alias("duration_category"),
            *[
                micros_to_minutes(col(f"p{percentile}")).alias(f"p{percentile}_minutes")
                for percentile in (low, high)
            ],
        )
        .filter(col("duration_category").isNotNull())
    )


def schedule_profile(
    visits: DataFrame,
    caregivers: DataFrame,
    long_visit_hours: int = 8,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the visit count, mean duration and number of long visits by day of week and time of day.

    Includes all completed visits by known caregivers, even those with a zero or negative duration.
    """
    return (
        with_duration(drop_orphan_visits(visits, caregivers, named=totals))
        .filter(visit.is_completed())
        .groupBy(
            visit.day_name().alias("day_of_week"),
            visit.day_period().alias("time_period"),
        )
        .agg(
            count("*").alias("total_visits"),
            rounded_ratio(exact_sum("duration"), count("*"), MICROS_PER_HOUR).alias(
                "avg_visit_duration_hours"
            ),
            count_if(col("duration") > long_visit_hours * MICROS_PER_HOUR).alias(
                f"long_visits_over_{long_visit_hours}hrs"
            ),
        )
        .orderBy("day_of_week", "time_period")
    )


def schedule_overrun(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Summarize how far actual durations exceed scheduled durations per caregiver, for visits where both are positive."""
    overruns = (
        valid_visits(visits.filter(col(visit.START) < col(visit.END)))
        .withColumn("scheduled", visit.scheduled_duration())
        .withColumn("overrun", greatest(col("duration") - col("scheduled"), lit(0)))
    )
    totals = overruns.groupBy("caregiver_id").agg(
        count("*").alias("visits"),
        count_if(col("overrun") > 0).alias("visits_over"),
        *[exact_sum(name).alias(name) for name in ("scheduled", "duration", "overrun")],
    )
    return with_identity(totals, caregivers).select(
        "caregiver_id",
        "agency_id",
        "visits",
        micros_to_hours(col("scheduled")).alias("scheduled_hours"),
        micros_to_hours(col("duration")).alias("actual_hours"),
        "visits_over",
        micros_to_hours(col("overrun")).alias("overrun_hours"),
        micros_to_hours(col("duration") - col("scheduled")).alias("net_overrun_hours"),
    )
