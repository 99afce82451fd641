"""Estimate the duration of visits whose clock-out is missing or invalid.

The estimate is the scheduled duration, plus the mean overrun for the visit type, plus the
caregiver's mean residual. Both effects are shrunk towards zero when the sample is small. A clock-in
that exactly matches the scheduled start was copied from the schedule, and the clock-out probably
was too, so separate effects are fitted for those visits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_to_minutes,
    trunc_div,
)
from caretally.reports.common import valid_visits
from caretally.workspace import materialize

CLOCK_ERROR_MINUTES = 120
"""Visits that deviate from their scheduled duration by more than this are excluded from training as clock errors."""

VISIT_TYPE_PRIOR_VISITS = 20
CAREGIVER_PRIOR_VISITS = 2
LENGTH_BAND_HOURS = (3, 6, 12)

_VISIT_TYPE_KEY = ["is_copied", "is_weekend", "is_night", "length_band"]
_CAREGIVER_KEY = ["caregiver_id", "is_copied"]


@dataclass(frozen=True)
class VisitLengthModel:
    """Overrun effects in seconds, per visit type (`kinds`, at most 32 rows) and per caregiver (`habits`)."""

    typical_seconds: float
    kinds: DataFrame
    habits: DataFrame

    def estimate(self, visits: DataFrame) -> DataFrame:
        """Add `estimated_minutes`, using only each visit's caregiver, schedule and clock-in."""
        baseline = when(
            col("scheduled") > 0, col("scheduled") / MICROS_PER_SECOND
        ).otherwise(self.typical_seconds)
        seconds = greatest(
            baseline + zeroifnull("kind_effect") + zeroifnull("habit_effect"), lit(0.0)
        )
        return (
            _with_features(visits)
            .join(broadcast(self.kinds), _VISIT_TYPE_KEY, "left")
            .join(self.habits, _CAREGIVER_KEY, "left")
            .select(*visits.columns, (seconds / 60).alias("estimated_minutes"))
        )


def fit_length_model(visits: DataFrame) -> VisitLengthModel:
    """Fit the model on valid visits, using a single aggregation in whole seconds."""
    overrun = col("duration") - col("scheduled")
    training_stats = materialize(
        _with_features(valid_visits(visits))
        .filter(
            (col("scheduled") > 0)
            & (F.abs(overrun) <= CLOCK_ERROR_MINUTES * MICROS_PER_MINUTE)
        )
        .groupBy("caregiver_id", *_VISIT_TYPE_KEY)
        .agg(
            count("*").alias("visits"),
            F.sum(trunc_div(overrun, MICROS_PER_SECOND)).alias("overrun"),
            F.sum(trunc_div(col("duration"), MICROS_PER_SECOND)).alias("seconds"),
        ),
        "length-record",
    )
    mean_seconds = training_stats.agg(
        zeroifnull(try_divide(F.sum("seconds"), F.sum("visits")))
    ).first()[0]
    visit_type_effects = training_stats.groupBy(*_VISIT_TYPE_KEY).agg(
        trunc_div(F.sum("overrun"), F.sum("visits") + VISIT_TYPE_PRIOR_VISITS).alias(
            "kind_effect"
        )
    )
    residual = F.sum(col("overrun") - col("visits") * col("kind_effect"))
    caregiver_effects = (
        training_stats.join(broadcast(visit_type_effects), _VISIT_TYPE_KEY)
        .groupBy(*_CAREGIVER_KEY)
        .agg(
            trunc_div(residual, F.sum("visits") + CAREGIVER_PRIOR_VISITS).alias(
                "habit_effect"
            )
        )
    )
    return VisitLengthModel(
        mean_seconds,
        visit_type_effects,
        materialize(caregiver_effects, "length-habits"),
    )


def estimate_missing_durations(visits: DataFrame, cutoff: date) -> DataFrame:
    """Train on valid visits before `cutoff`, and estimate the duration of all other visits with a clock-in.

    Later valid visits also include `actual_minutes`, so the estimates can be evaluated.
    """
    is_training = visit.starts_before(cutoff) & visit.is_completed() & visit.is_valid()
    estimated = fit_length_model(visits.filter(is_training)).estimate(
        visits.filter(~visit.is_missed() & ~is_training)
    )
    actual = when(visit.is_valid(), micros_to_minutes(visit.actual_duration()))
    return estimated.select(
        "carelog_id",
        "caregiver_id",
        "estimated_minutes",
        actual.alias("actual_minutes"),
    )


def _with_features(visits: DataFrame) -> DataFrame:
    return visits.withColumn("scheduled", visit.scheduled_duration()).withColumns(
        {
            "is_copied": col(visit.CLOCK_IN) == col(visit.START),
            "is_weekend": visit.is_weekend(),
            "is_night": visit.is_night(),
            "length_band": sum(
                (col("scheduled") > hours * MICROS_PER_HOUR).cast("int")
                for hours in LENGTH_BAND_HOURS
            ),
        }
    )
