"""Regress visit overrun on schedule features with ordinary least squares.

One aggregation computes the sums for the normal equations. These are integers, so the five equations
are solved in exact rational arithmetic and a singular system is detected reliably.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caretally.functions import visits as visit
from caretally.functions.exact import MICROS_PER_HOUR, MICROS_PER_MINUTE, exact_sum
from caretally.models.visit_length import CLOCK_ERROR_MINUTES
from caretally.operators.rows import create_small_df
from caretally.reports.common import valid_visits

REGRESSION_TERMS = ("intercept", "scheduled_hours", "weekend", "night", "split")


def fit_overrun_regression(
    visits: DataFrame, clock_error_minutes: int = CLOCK_ERROR_MINUTES
) -> DataFrame:
    """Return each term's coefficient in minutes of overrun per unit; all null if the terms are collinear."""
    length = col("length").cast("decimal(18,0)")
    group_stats = (
        valid_visits(visits)
        .withColumn("length", visit.scheduled_duration())
        .withColumn("overrun", col("duration") - col("length"))
        .filter(
            (col("length") > 0)
            & (F.abs("overrun") <= clock_error_minutes * MICROS_PER_MINUTE)
        )
        .groupBy(visit.is_weekend(), visit.is_night(), col("split").eqNullSafe(True))
        .agg(
            F.count("*"),
            exact_sum("length"),
            F.sum(length * length),
            exact_sum("overrun"),
            F.sum(length * col("overrun").cast("decimal(18,0)")),
        )
    )
    # There are at most eight groups, and scheduled length is the only feature that varies within a group.
    gram, moments, visits_used = (
        np.zeros((5, 5), dtype=object),
        np.zeros(5, dtype=object),
        0,
    )
    length_basis = np.array([0, Fraction(1, MICROS_PER_HOUR), 0, 0, 0], dtype=object)
    for row in group_stats.collect():
        weekend, night, split, count, sum_x, sum_xx, sum_y, sum_xy = map(int, row)
        indicators = np.array([1, 0, weekend, night, split], dtype=object)
        gram += count * np.outer(indicators, indicators) + sum_xx * np.outer(
            length_basis, length_basis
        )
        gram += sum_x * (
            np.outer(indicators, length_basis) + np.outer(length_basis, indicators)
        )
        moments += (sum_y * indicators + sum_xy * length_basis) * Fraction(
            1, MICROS_PER_MINUTE
        )
        visits_used += count
    coefficients = _solve_normal_equations(gram, moments) or [None] * len(
        REGRESSION_TERMS
    )
    rows = [
        (term, coefficient, visits_used)
        for term, coefficient in zip(REGRESSION_TERMS, coefficients)
    ]
    return create_small_df(
        visits.sparkSession, rows, "term string, coefficient double, visits_used bigint"
    )


def _solve_normal_equations(
    gram: np.ndarray, moments: np.ndarray
) -> list[float] | None:
    """Solve by Gauss-Jordan elimination. A Gram matrix needs no row swaps: a zero pivot means it is singular."""
    augmented = np.column_stack([gram, moments]) * Fraction(1)
    for i in range(len(augmented)):
        if augmented[i, i] == 0:
            return None
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return [float(value) for value in augmented[:, -1]]
