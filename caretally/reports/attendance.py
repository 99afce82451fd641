"""Caregiver attendance and punctuality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, unix_date

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_MINUTE,
    micros_to_minutes,
    rounded_percent,
)
from caretally.operators.percentiles import percentiles_per_group
from caretally.operators.rows import sort_computed
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver,
    with_identity,
)
from caretally.workspace import materialize


def visit_completion(
    visits: DataFrame, caregivers: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Rank caregivers who have visits by their number of completed visits (those with both clock times)."""
    counts = aggregate_by_caregiver(
        visits, count_if(visit.is_completed()).alias("completed_visits"), totals=totals
    )
    rate = rounded_percent(col("completed_visits"), col("total_visits"))
    return (
        with_identity(counts, caregivers)
        .select(
            *IDENTITY_COLUMNS,
            "completed_visits",
            "total_visits",
            rate.alias("completion_rate_percent"),
        )
        .transform(sort_computed, desc("completed_visits"), "caregiver_id")
    )


def reliability_issues(
    visits: DataFrame,
    caregivers: DataFrame,
    grace_minutes: float = visit.GRACE_MINUTES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return caregivers with a missed visit, late arrival or cancellation, sorted by descending issue count.

    A cancelled visit that was also missed or late counts twice, so the rate can reach 200%.
    """
    counts = (
        aggregate_by_caregiver(
            visits, *visit.issue_counts(grace_minutes), totals=totals
        )
        .withColumnRenamed("total_visits", "total_scheduled_visits")
        .withColumn("total_reliability_issues", visit.total_issues())
        .filter(col("total_reliability_issues") > 0)
    )
    rate = rounded_percent(
        col("total_reliability_issues"), col("total_scheduled_visits")
    )
    sort_order = desc("total_reliability_issues"), desc(
        "reliability_issue_rate_percent"
    )
    return (
        with_identity(counts, caregivers)
        .select(
            *IDENTITY_COLUMNS,
            *counts.columns[1:],
            rate.alias("reliability_issue_rate_percent"),
        )
        .transform(sort_computed, *sort_order, "caregiver_id")
    )


def rolling_reliability(
    visits: DataFrame, days: int = 28, grace_minutes: float = visit.GRACE_MINUTES
) -> DataFrame:
    """Return visit and issue counts per caregiver and visit day, over a trailing window of `days` days."""
    daily_counts = visits.groupBy(
        "caregiver_id", visit.visit_day().alias("visit_day")
    ).agg(count("*").alias("visits"), *visit.issue_counts(grace_minutes))
    # Pre-aggregating to one row per day keeps window partitions small, even for a hot caregiver_id.
    rolling_window = (
        Window.partitionBy("caregiver_id")
        .orderBy(unix_date("visit_day"))
        .rangeBetween(1 - days, 0)
    )
    visits_column = f"visits_{days}d"
    issues_column = f"issues_{days}d"
    return daily_counts.select(
        "caregiver_id",
        "visit_day",
        F.sum("visits").over(rolling_window).alias(visits_column),
        F.sum(visit.total_issues()).over(rolling_window).alias(issues_column),
    ).withColumn("issue_rate_percent", col(issues_column) * 100 / col(visits_column))


def daily_attendance(
    visits: DataFrame, grace_minutes: float = visit.GRACE_MINUTES
) -> DataFrame:
    """Count scheduled, completed, missed, late and cancelled visits per booking agency and day."""
    return visits.groupBy("agency_id", visit.visit_day().alias("visit_day")).agg(
        count("*").alias("scheduled_visits"),
        count_if(visit.is_completed()).alias("completed_visits"),
        *visit.issue_counts(grace_minutes),
    )


def arrival_delay_distribution(
    visits: DataFrame, grace_minutes: float = visit.GRACE_MINUTES
) -> DataFrame:
    """Summarize arrival delays per booking agency and month, including the exact median and 90th percentile."""
    arrivals = visits.filter(~visit.is_missed()).select(
        "agency_id",
        visit.visit_month().alias("visit_month"),
        visit.arrival_delay().alias("delay"),
    )
    counts = {
        "on_time": count_if(col("delay") <= 0),
        "late_arrivals": count_if(
            col("delay") > round(grace_minutes * MICROS_PER_MINUTE)
        ),
    }
    return percentiles_per_group(
        arrivals, ["agency_id", "visit_month"], "delay", [50, 90], counts
    ).select(
        "agency_id",
        "visit_month",
        col("count").alias("arrivals"),
        "on_time",
        (col("count") - col("on_time") - col("late_arrivals")).alias("slightly_late"),
        "late_arrivals",
        micros_to_minutes(col("p50")).alias("median_delay_minutes"),
        micros_to_minutes(col("p90")).alias("p90_delay_minutes"),
    )


def top_caregivers_per_agency(
    visits: DataFrame, caregivers: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the top caregivers per agency and month by completed visits. Ties share a rank and are all included."""
    monthly_counts = (
        visits.filter(visit.is_completed())
        .groupBy("caregiver_id", visit.visit_month().alias("visit_month"))
        .agg(count("*").alias("completed_visits"))
    )
    scores = materialize(with_identity(monthly_counts, caregivers), "monthly-scores")
    # Rank distinct scores rather than caregivers, so window partitions stay small for large agencies with many ties.
    score_keys = ["agency_id", "visit_month", "completed_visits"]
    rank_window = Window.partitionBy("agency_id", "visit_month").orderBy(
        desc("completed_visits")
    )
    top_scores = (
        scores.groupBy(*score_keys)
        .agg(count("*").alias("tied"))
        .withColumn("place", F.sum("tied").over(rank_window) - col("tied") + 1)
        .filter(col("place") <= max_rank)
    )
    return scores.join(top_scores, score_keys).select(
        "agency_id",
        "visit_month",
        "caregiver_id",
        "caregiver_name",
        "completed_visits",
        col("place").cast("int"),
    )
