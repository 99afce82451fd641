"""Predict the probability that an upcoming visit is missed.

The probability is the miss rate of the visit's time slot times a factor for its caregiver. Each
factor is the ratio of observed to expected misses for the slots worked, shrunk towards the agency's
factor when the caregiver has little history (a gamma-Poisson credibility estimate). Fitting uses a
single integer aggregation over the visits, so it is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.workspace import materialize

SLOT_PRIOR_VISITS = 200
"""Weight, in visits, of the prior that shrinks each slot's miss rate towards the overall rate."""

AGENCY_PRIOR_MISSES = 40.0
CAREGIVER_PRIOR_MISSES = 1.0
"""Number of expected misses at which an agency's or caregiver's history has the same weight as the prior."""

MAX_PROBABILITY = 0.95

_SLOT_KEY = ["is_weekend", "period"]
_MILLION = 1_000_000


@dataclass(frozen=True)
class MissedVisitModel:
    """Miss rates for up to eight time slots, and adjustment factors per agency and per caregiver."""

    overall_rate: float
    slots: DataFrame
    agencies: DataFrame
    caregivers: DataFrame

    def score(self, visits: DataFrame) -> DataFrame:
        """Add `miss_probability`, using only each visit's ids and scheduled start."""
        factor = coalesce("caregiver_factor", "agency_factor", lit(1.0))
        probability = least(
            coalesce("rate", lit(self.overall_rate)) * factor, lit(MAX_PROBABILITY)
        )
        return (
            _with_slot_columns(visits)
            .join(broadcast(self.slots), _SLOT_KEY, "left")
            .join(self.agencies, "agency_id", "left")
            .join(self.caregivers, "caregiver_id", "left")
            .select(*visits.columns, probability.alias("miss_probability"))
        )


def fit_missed_visit_model(
    visits: DataFrame, caregivers: DataFrame
) -> MissedVisitModel:
    """Fit the model on past visits. A caregiver's agency is their employer, falling back to a booking agency."""
    attendance = materialize(
        _with_slot_columns(visits)
        .groupBy("caregiver_id", col("agency_id").alias("booked_by"), *_SLOT_KEY)
        .agg(count("*").alias("visits"), count_if(visit.is_missed()).alias("missed")),
        "attendance-record",
    )
    overall_rate = attendance.agg(
        zeroifnull(try_divide(F.sum("missed"), F.sum("visits")))
    ).first()[0]
    smoothed_rate = (F.sum("missed") + SLOT_PRIOR_VISITS * overall_rate) / (
        F.sum("visits") + SLOT_PRIOR_VISITS
    )
    slot_rates = attendance.groupBy(*_SLOT_KEY).agg(smoothed_rate.alias("rate"))

    expected_millionths = col("visits") * floor(col("rate") * _MILLION)
    caregiver_stats = (
        attendance.join(broadcast(slot_rates), _SLOT_KEY)
        .groupBy("caregiver_id")
        .agg(
            F.sum("missed").alias("missed"),
            F.sum(expected_millionths).alias("expected"),
            F.min("booked_by").alias("booked_by"),
        )
        .join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id", "left")
        .withColumn("agency_id", coalesce("agency_id", "booked_by"))
    )
    caregiver_stats = materialize(caregiver_stats, "miss-records")
    agency_factor = _credibility_factor(
        F.sum("missed"), F.sum("expected"), lit(1.0), AGENCY_PRIOR_MISSES
    )
    agency_factors = materialize(
        caregiver_stats.groupBy("agency_id").agg(agency_factor.alias("agency_factor")),
        "miss-factors",
    )
    caregiver_factor = _credibility_factor(
        col("missed"), col("expected"), col("agency_factor"), CAREGIVER_PRIOR_MISSES
    )
    caregiver_factors = caregiver_stats.join(agency_factors, "agency_id").select(
        "caregiver_id", caregiver_factor.alias("caregiver_factor")
    )
    return MissedVisitModel(overall_rate, slot_rates, agency_factors, caregiver_factors)


def predict_missed_visits(
    visits: DataFrame, caregivers: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the visits before `cutoff` and score the rest, returning each prediction with the actual outcome."""
    is_training = visit.starts_before(cutoff)
    scored = fit_missed_visit_model(visits.filter(is_training), caregivers).score(
        visits.filter(~is_training)
    )
    return scored.select(
        "carelog_id",
        "caregiver_id",
        "miss_probability",
        visit.is_missed().alias("missed"),
    )


def _with_slot_columns(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {"is_weekend": visit.is_weekend(), "period": visit.day_period()}
    )


def _credibility_factor(
    missed: Column, expected_millionths: Column, prior: Column, prior_weight: float
) -> Column:
    return (missed + prior * prior_weight) / (
        expected_millionths / _MILLION + prior_weight
    )
