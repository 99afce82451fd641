"""Shared report definitions of visit durations and of completed, valid, missed, late and cancelled visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    lit,
    trunc,
    weekday,
    when,
)

from caretally.functions.exact import MICROS_PER_HOUR, MICROS_PER_MINUTE, elapsed_micros
from caretally.functions.text import has_content

START = "start_datetime"
END = "end_datetime"
CLOCK_IN = "clock_in_actual_datetime"
CLOCK_OUT = "clock_out_actual_datetime"

# Default business thresholds for all jobs.
GRACE_MINUTES = 30
OVERTIME_THRESHOLD_HOURS = 40
CANCELLED_STATUSES = (0, -1)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time-of-day buckets, each mapped to an inclusive range of scheduled start hours.
DAY_PERIODS = {
    "Morning (6-11)": (6, 11),
    "Afternoon (12-17)": (12, 17),
    "Evening (18-22)": (18, 22),
}
NIGHT_PERIOD = "Night/Early (23-5)"


def is_completed() -> Column:
    """Return whether both clock-in and clock-out were recorded, regardless of their order."""
    return col(CLOCK_IN).isNotNull() & col(CLOCK_OUT).isNotNull()


def is_valid() -> Column:
    """Return whether clock-in is strictly before clock-out, or null if either is missing."""
    return col(CLOCK_IN) < col(CLOCK_OUT)


def is_missed() -> Column:
    return col(CLOCK_IN).isNull()


def is_late(grace_minutes: float = GRACE_MINUTES) -> Column:
    """Return whether clock-in is after the grace period, or null for a missed visit."""
    return arrival_delay() > round(grace_minutes * MICROS_PER_MINUTE)


def is_cancelled() -> Column:
    return col("status").isin(*CANCELLED_STATUSES)


def is_documented() -> Column:
    return has_content(col("documentation"))


def clock_times_match_schedule() -> Column:
    """Return whether both clock times exactly match the schedule, which is very rare for real clock data."""
    return (col(CLOCK_IN) == col(START)) & (col(CLOCK_OUT) == col(END))


def issue_counts(grace_minutes: float = GRACE_MINUTES) -> list[Column]:
    """Return aggregates counting missed visits, late arrivals and cancellations. A visit may count in two of them."""
    return [
        count_if(is_missed()).alias("missed_visits"),
        count_if(is_late(grace_minutes)).alias("late_arrivals"),
        count_if(is_cancelled()).alias("cancellations"),
    ]


def total_issues() -> Column:
    """Return the sum of the three columns produced by `issue_counts`."""
    return col("missed_visits") + col("late_arrivals") + col("cancellations")


def actual_duration() -> Column:
    """Return microseconds from clock-in to clock-out (possibly zero or negative), or null if either is missing."""
    return elapsed_micros(CLOCK_IN, CLOCK_OUT)


def scheduled_duration() -> Column:
    return elapsed_micros(START, END)


def arrival_delay() -> Column:
    """Return microseconds from the scheduled start to clock-in, negative for an early arrival."""
    return elapsed_micros(START, CLOCK_IN)


def overtime(
    worked_micros: Column, threshold_hours: float = OVERTIME_THRESHOLD_HOURS
) -> Column:
    """Return the microseconds by which a weekly total exceeds the overtime threshold, or 0."""
    return greatest(worked_micros - round(threshold_hours * MICROS_PER_HOUR), lit(0))


def visit_day() -> Column:
    return col(START).cast("date")


def visit_week() -> Column:
    """Return the Monday of the week containing the visit's scheduled start."""
    return trunc(visit_day(), "week")


def visit_month() -> Column:
    return trunc(visit_day(), "month")


def day_name() -> Column:
    return get(lit(list(DAY_NAMES)), weekday(visit_day()))


def is_weekend() -> Column:
    return weekday(visit_day()) >= 5


def is_night() -> Column:
    return day_period() == NIGHT_PERIOD


def starts_before(day: date) -> Column:
    """Return whether the scheduled start is before the start of `day`. Supports Parquet predicate pushdown."""
    return col(START) < lit(day).cast("timestamp_ntz")


def day_period() -> Column:
    """Return the time-of-day bucket of the visit's scheduled start."""
    hour = F.hour(START)
    periods = [
        when(hour.between(first_hour, last_hour), name)
        for name, (first_hour, last_hour) in DAY_PERIODS.items()
    ]
    return coalesce(*periods, lit(NIGHT_PERIOD))


def caregiver_name() -> Column:
    """Return the caregiver's full name, or null if the first or last name is null."""
    return concat("first_name", lit(" "), "last_name")
