"""Exact arithmetic on durations.

Durations are integer microseconds. Sums, thresholds and rounding use integer arithmetic, so a week of exactly
40 hours never counts as overtime and results do not depend on the order in which rows are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    nullifzero,
    pmod,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WIDE_INTEGER = "decimal(32,0)"
"""Wide enough for any sum of microseconds. A bigint would overflow at 2.5 billion hours."""


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch, regardless of the session time zone."""
    return _interval_to_micros(
        col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def elapsed_micros(start_col: str, end_col: str) -> Column:
    """Return the signed difference in microseconds between two TIMESTAMP_NTZ columns. No time zone is applied."""
    return _interval_to_micros(col(end_col) - col(start_col))


def micros_to_date(micros: Column) -> Column:
    """Convert epoch microseconds, as returned by `epoch_micros`, to a date."""
    return date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def exact_sum(micros_col: str) -> Column:
    """Return an aggregate expression that sums a column of microseconds, or gives 0 if there are no values.

    Whole and fractional seconds are summed separately as bigints and cast to decimal once per group, which
    is several times faster than adding decimals row by row.
    """
    seconds_sql = f"CAST(sum(`{micros_col}` DIV {MICROS_PER_SECOND}) AS DECIMAL(20,0))"
    return expr(
        f"CAST(coalesce({seconds_sql} * {MICROS_PER_SECOND} + sum(`{micros_col}` % {MICROS_PER_SECOND}), 0) AS {WIDE_INTEGER})"
    )


def micros_to_hours(micros: Column) -> Column:
    return micros.cast("double") / MICROS_PER_HOUR


def micros_to_minutes(micros: Column) -> Column:
    return micros.cast("double") / MICROS_PER_MINUTE


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def rounded_ratio(
    numerator: Column, denominator: Column | int = 1, unit: int = 1
) -> Column:
    """Return `numerator / (denominator * unit)` rounded to two decimal places, with ties away from zero.

    Both operands must be integers and the denominator must be non-negative. Division by zero returns null.
    """
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = nullifzero(lit(denominator)).cast("decimal(20,0)") * unit
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return trunc_div(dividend * 200 + rounding_offset, divisor * 2) / 100.0


def rounded_percent(part: Column, total: Column) -> Column:
    return rounded_ratio(part * 100, total)


def _interval_to_micros(interval: Column) -> Column:
    return trunc_div(interval, expr("INTERVAL '0.000001' SECOND"))
