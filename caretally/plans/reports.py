"""Plans that report on the stored tables. `data_dir` may also be the path of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.quality import stored
from caretally.reports import (
    attendance,
    documentation,
    durations,
    estimates,
    overtime,
    people,
    split_visits,
    workforce,
)
from caretally.sources.tables import DataFolder
from caretally.workspace import materialize


def visit_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank caregivers by completed visits."""
    data = DataFolder(spark, data_dir)
    return attendance.visit_completion(data.visits, data.caregivers)


def reliability_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List caregivers with missed visits, late arrivals or cancellations."""
    data = DataFolder(spark, data_dir)
    return attendance.reliability_issues(data.visits, data.caregivers)


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caregiver's mean visit duration, with counts of missing and inconsistent clock times."""
    data = DataFolder(spark, data_dir)
    return durations.visit_duration(data.visits, data.caregivers)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits below the 10th or above the 90th percentile of all visit durations."""
    data = DataFolder(spark, data_dir)
    return durations.duration_outliers(data.visits, data.caregivers)


def documentation_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade caregivers on the frequency and completeness of their notes."""
    data = DataFolder(spark, data_dir)
    return documentation.documentation_grades(data.visits, data.caregivers)


def documentation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notes that are empty, short, long, repetitive or contain markup."""
    return documentation.documentation_audit(DataFolder(spark, data_dir).visits)


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which caregivers exceed 40 hours a week, how often and by how much."""
    data = DataFolder(spark, data_dir)
    return overtime.weekly_overtime(data.visits, data.caregivers)


def agency_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's hours per caregiver and weeks over capacity."""
    data = DataFolder(spark, data_dir)
    return overtime.agency_overtime(data.visits, data.caregivers)


def schedule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visit counts and durations by day of week and time of day."""
    data = DataFolder(spark, data_dir)
    return durations.schedule_profile(data.visits, data.caregivers)


def top_caregivers_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three caregivers per agency and month."""
    data = DataFolder(spark, data_dir)
    return attendance.top_caregivers_per_agency(data.visits, data.caregivers)


def rolling_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each caregiver's reliability issues over a rolling 28-day window."""
    return attendance.rolling_reliability(DataFolder(spark, data_dir).visits)


def arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays per agency and month."""
    return attendance.arrival_delay_distribution(DataFolder(spark, data_dir).visits)


def agency_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose duration is an outlier within their agency."""
    data = DataFolder(spark, data_dir)
    return durations.agency_duration_outliers(data.visits, data.caregivers)


def schedule_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled visit duration per caregiver."""
    data = DataFolder(spark, data_dir)
    return durations.schedule_overrun(data.visits, data.caregivers)


def copied_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate notes that a caregiver used on three or more days."""
    return documentation.copied_notes(DataFolder(spark, data_dir).visits)


def doubled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive duplicate words in notes."""
    return documentation.doubled_words(DataFolder(spark, data_dir).visits)


def payable_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly payroll hours, counting overlapping intervals once."""
    return overtime.payable_weekly_hours(DataFolder(spark, data_dir).visits)


def overtime_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each week's overtime to the visits that caused it."""
    return overtime.overtime_by_visit(DataFolder(spark, data_dir).visits)


def overtime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a few caregivers account for most overtime."""
    data = DataFolder(spark, data_dir)
    return overtime.overtime_concentration(data.visits, data.caregivers)


def overtime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive overtime weeks."""
    return overtime.overtime_streaks(DataFolder(spark, data_dir).visits)


def franchisor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, visits and hours per agency, per franchisor and overall."""
    data = DataFolder(spark, data_dir)
    return workforce.franchisor_rollup(data.visits, data.caregivers)


def caregiver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics per working caregiver."""
    data = DataFolder(spark, data_dir)
    return workforce.caregiver_scorecard(data.visits, data.caregivers)


def idle_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active caregivers who have never worked or have not worked for four weeks."""
    data = DataFolder(spark, data_dir)
    return workforce.idle_caregivers(data.visits, data.caregivers)


def applicant_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's profiles by hiring stage."""
    data = DataFolder(spark, data_dir)
    return workforce.applicant_funnel(data.visits, data.caregivers)


def onboarding_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly caregiver retention for each onboarding-month cohort."""
    data = DataFolder(spark, data_dir)
    return workforce.onboarding_retention(data.visits, data.caregivers)


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent visits per agency and day."""
    return workforce.peak_concurrent_visits(DataFolder(spark, data_dir).visits)


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate profiles within an agency."""
    return people.similar_profiles(DataFolder(spark, data_dir).caregivers)


def same_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles that belong to the same person, linked by shared email addresses and phone numbers."""
    return people.same_person_profiles(DataFolder(spark, data_dir).caregivers)


def person_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overtime for people who work under multiple profiles."""
    data = DataFolder(spark, data_dir)
    return people.person_overtime(data.visits, data.caregivers)


def split_visit_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each part of a split visit to its root visit."""
    return split_visits.split_visit_roots(DataFolder(spark, data_dir).visits)


def split_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span and total hours of each split visit."""
    return split_visits.split_visit_totals(DataFolder(spark, data_dir).visits)


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each not-null, length, unique and foreign-key constraint."""
    data = DataFolder(spark, data_dir)
    return stored.store_integrity(data.visits, data.caregivers)


def tenant_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose tenant differs from their caregiver's."""
    data = DataFolder(spark, data_dir)
    return stored.tenant_mismatches(data.visits, data.caregivers)


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose clock times overlap another visit by the same caregiver."""
    return stored.overlapping_visits(DataFolder(spark, data_dir).visits)


def clock_method_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each agency's clock-in and clock-out methods."""
    return stored.clock_method_audit(DataFolder(spark, data_dir).visits)


def visit_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with impossible or implausible timestamps."""
    return stored.visit_time_audit(DataFolder(spark, data_dir).visits)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate visit duration percentiles per agency and overall."""
    return estimates.approx_duration_percentiles(DataFolder(spark, data_dir).visits)


def approx_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visit duration outliers using approximate thresholds."""
    return estimates.approx_duration_outliers(DataFolder(spark, data_dir).visits)


def approx_stock_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate phrases used in place of real notes."""
    return estimates.stock_notes(DataFolder(spark, data_dir).visits)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of each agency's completed visits."""
    return estimates.audit_sample(DataFolder(spark, data_dir).visits)


def approx_working_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate headcount per franchisor and period from materialized daily sketches."""
    sketches = materialize(
        estimates.daily_staff_sketches(DataFolder(spark, data_dir).visits),
        "daily-staff",
    )
    return estimates.approx_working_caregivers(sketches)
