"""Forecast each agency's weekly care hours with exponential smoothing.

Booked hours are smoothed, because missed visits and overruns make worked hours noisier, and then
scaled by the agency's historical ratio of worked to booked hours. A smoothed level is a weighted
mean of past weeks, so one aggregation fits all agencies. The decay factor is selected by backtesting
on the last weeks before the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    try_divide,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import MICROS_PER_HOUR, exact_sum, micros_to_hours
from caretally.workspace import materialize

DECAY_FACTORS = (0.2, 0.35, 0.5, 0.65, 0.8)
"""Candidate decay factors: the weight of a week relative to the following week."""

LATE_CLOCK_OUT_HOURS = 4
"""Time beyond the scheduled duration plus this margin is treated as a forgotten clock-out and excluded from training."""

PRIOR_HOURS = 100
"""Weight, in hours, of the prior that shrinks each agency's worked-to-booked ratio towards the overall ratio."""


def forecast_agency_hours(
    visits: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual hours per agency for the weeks starting at `cutoff`, which must be a Monday.

    Training uses only visits before the cutoff, and agencies with no such visits are not forecast.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"The cutoff must be a Monday, not {cutoff:%A %d %B %Y}.")
    weekly = materialize(
        visits.withColumn("actual", greatest(visit.actual_duration(), lit(0)))
        .withColumn("booked", greatest(visit.scheduled_duration(), lit(0)))
        .withColumn(
            "worked",
            least("actual", col("booked") + LATE_CLOCK_OUT_HOURS * MICROS_PER_HOUR),
        )
        .groupBy(
            "agency_id",
            (datediff(visit.visit_week(), lit(cutoff)) / 7).cast("int").alias("week"),
        )
        .agg(*[exact_sum(name).alias(name) for name in ("actual", "booked", "worked")]),
        "agency-weeks",
    )
    backtest = _build_candidate_forecasts(weekly, -horizon_weeks, horizon_weeks)
    abs_errors = [
        F.abs(get("forecasts", i) - micros_to_hours(zeroifnull("worked")))
        for i in range(len(DECAY_FACTORS))
    ]
    total_errors = backtest.agg(
        *[zeroifnull(_deterministic_sum(error)) for error in abs_errors]
    ).first()
    return _build_candidate_forecasts(weekly, 0, horizon_weeks).select(
        "agency_id",
        date_add(lit(cutoff), col("week") * 7).alias("week_start"),
        get("forecasts", total_errors.index(min(total_errors))).alias("forecast_hours"),
        micros_to_hours(zeroifnull("actual")).alias("actual_hours"),
    )


def _build_candidate_forecasts(
    weekly: DataFrame, first_week: int, horizon_weeks: int
) -> DataFrame:
    """Return actuals and a forecast per decay factor for each agency and week, trained on weeks before `first_week`."""
    lag = first_week - 1 - col("week")
    history = weekly.filter(lag >= 0)
    totals = [micros_to_hours(F.sum(name)).alias(name) for name in ("worked", "booked")]
    overall_ratio = (
        history.agg(*totals).select(zeroifnull(try_divide("worked", "booked"))).scalar()
    )
    worked_ratio = (col("worked") + PRIOR_HOURS * overall_ratio) / (
        col("booked") + PRIOR_HOURS
    )
    return (
        history.groupBy("agency_id")
        .agg(
            array(*[_smoothed_level(lag, decay) for decay in DECAY_FACTORS]).alias(
                "levels"
            ),
            *totals,
        )
        .withColumn("share", worked_ratio)
        .select(
            "agency_id",
            transform("levels", lambda level: level * col("share")).alias("forecasts"),
        )
        .withColumn(
            "week",
            explode(sequence(lit(first_week), lit(first_week + horizon_weeks - 1))),
        )
        .join(weekly, ["agency_id", "week"], "left")
    )


def _smoothed_level(lag: Column, decay: float) -> Column:
    # Weeks without visits have no row, but count as 0 from the agency's first week on.
    total_weight = (1 - F.pow(lit(decay), F.max(lag) + 1)) / (1 - decay)
    return (
        _deterministic_sum(micros_to_hours(col("booked")) * F.pow(lit(decay), lag))
        / total_weight
    )


def _deterministic_sum(hours: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(hours.cast("decimal(24,6)")).cast("double")
