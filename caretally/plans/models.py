"""Plans that fit models on the stored visits. Predictive plans train on data before `CUTOFF` and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.models import (
    agency_hours,
    missed_visits,
    overrun,
    segments,
    suspicion,
    visit_length,
)
from caretally.sources.tables import DataFolder

CUTOFF = date(2025, 2, 3)


def predict_missed_visits(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each visit on or after the cutoff is missed."""
    data = DataFolder(spark, data_dir)
    return missed_visits.predict_missed_visits(data.visits, data.caregivers, cutoff)


def estimate_missing_durations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate durations for visits with a missing or invalid clock-out, and for all visits on or after the cutoff."""
    return visit_length.estimate_missing_durations(
        DataFolder(spark, data_dir).visits, cutoff
    )


def forecast_agency_hours(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each agency's forecast and actual hours for the four weeks starting at the cutoff."""
    return agency_hours.forecast_agency_hours(
        DataFolder(spark, data_dir).visits, cutoff
    )


def caregiver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster caregivers into five segments by work pattern."""
    return segments.segment_caregivers(DataFolder(spark, data_dir).visits)


def overrun_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overrun in minutes associated with long, weekend, night and split schedules."""
    return overrun.fit_overrun_regression(DataFolder(spark, data_dir).visits)


def suspicious_visit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clocked visits by anomaly score relative to their caregiver and agency."""
    data = DataFolder(spark, data_dir)
    return suspicion.score_suspicious_visits(data.visits, data.caregivers)
