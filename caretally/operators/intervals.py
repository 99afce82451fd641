"""Overlap, coverage and sessionization of time intervals, using sweep lines instead of pairwise self-joins.

Intervals are half-open: [`begins`, `ends`). Both columns are `timestamp_ntz`, and `begins` must be
strictly less than `ends`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from caretally.functions.exact import micros_to_date, epoch_micros, floor_div
from caretally.operators.running import SLICE_ROWS, with_preceding_totals


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Count how many others in its group each interval `overlaps`. Adjacent intervals do not overlap.

    The count is the number of other intervals that start before it ends, minus those that have ended by its start.
    """
    events = intervals.select(
        *keys, id_col, expr("stack(2, begins, 1, 0, ends, 0, 1) AS (at, opens, closes)")
    )
    running = with_preceding_totals(
        events,
        keys,
        ["at", "opens", id_col],
        sums=["opens", "closes"],
        slice_rows=slice_rows,
    )
    contribution = when(col("closes") == 1, col("opens_before") - 1).otherwise(
        -col("closes_before")
    )
    return running.groupBy(id_col, *keys).agg(F.sum(contribution).alias("overlaps"))


def trim_overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Trim each interval to the time not covered by earlier intervals in its group, and drop empty results."""
    running = with_preceding_totals(
        intervals, keys, ["begins", id_col], maxima=["ends"], slice_rows=slice_rows
    )
    trimmed = running.withColumn("begins", greatest("begins", "ends_before")).drop(
        "ends_before"
    )
    return trimmed.filter(col("begins") < col("ends"))


def split_by_week(intervals: DataFrame) -> DataFrame:
    """Split intervals at week boundaries (Monday 00:00), and add each segment's `week_start`."""
    day_offsets = sequence(lit(0), datediff(_last_day(), "first_week"), lit(7))
    return (
        intervals.withColumn("first_week", trunc(_first_day(), "week"))
        .withColumn("days_on", explode(day_offsets))
        .withColumn("week_start", date_add("first_week", "days_on"))
        .withColumns(
            {
                "begins": greatest("begins", col("week_start").cast("timestamp_ntz")),
                "ends": least("ends", date_add("week_start", 7).cast("timestamp_ntz")),
            }
        )
        .drop("first_week", "days_on")
    )


def compute_daily_peaks(
    intervals: DataFrame, keys: Sequence[str], id_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the `peak` concurrency and when it is first reached (`peak_at`), per group and active `day`."""
    events = intervals.select(
        *keys,
        F.hash(id_col).alias("tie"),
        expr("stack(2, begins, 1, ends, -1) AS (at, step)"),
    )
    # End events sort before start events at the same timestamp, so the running count never overstates concurrency.
    running = with_preceding_totals(
        events, keys, ["at", "step", "tie"], sums=["step"], slice_rows=slice_rows
    )
    is_start = col("step") > 0
    midnight = col("day").cast("timestamp_ntz")
    day_window = Window.partitionBy(*keys).orderBy("day")
    event_days = (
        running.withColumn("day", col("at").cast("date"))
        .groupBy(*keys, "day")
        .agg(
            F.min(
                when(is_start, _peak_sort_key(col("step_before") + 1, col("at")))
            ).alias("best"),
            F.sum("step").alias("change"),
            count_if(~is_start & (col("at") == midnight)).alias("over_at_midnight"),
        )
        .withColumns(
            {
                "left_open": F.sum("change").over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
    )
    # Forward-fill the end-of-day count across the following days that have no events.
    gap_days = when(col("left_open") > 0, datediff("next_day", "day") - 1).otherwise(0)
    day_start_peak = _peak_sort_key(
        col("left_open") - col("change") - col("over_at_midnight"), midnight
    )
    gap_day_peak = _peak_sort_key(col("left_open"), midnight)
    peak = when(col("days_on") == 0, least("best", day_start_peak)).otherwise(
        gap_day_peak
    )
    return (
        event_days.withColumn("days_on", explode(sequence(lit(0), gap_days)))
        .withColumn("day", date_add("day", "days_on"))
        .select(
            *keys,
            "day",
            (-peak["most_first"]).alias("peak"),
            peak["at"].alias("peak_at"),
        )
        .filter(col("peak") > 0)
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap_micros: int, weight_col: str
) -> DataFrame:
    """Merge each group's intervals into sessions separated by at least `gap_micros` of inactivity.

    `weight_col` is summed. Sessions are intervals themselves, so they can be merged again with later data.
    """
    # Intervals that start in the same gap-sized time bucket always share a session. Pre-aggregating them
    # limits the window to a few rows per day, regardless of group size.
    time_bucket = floor_div(epoch_micros("begins"), gap_micros)
    aggregates = [
        F.min("begins").alias("begins"),
        F.max("ends").alias("ends"),
        F.sum(weight_col).alias(weight_col),
    ]
    window = Window.partitionBy(*keys).orderBy("begins")
    latest_end = F.max(epoch_micros("ends")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket.alias("cell"))
        .agg(*aggregates)
        .withColumn("follows_gap", epoch_micros("begins") >= latest_end + gap_micros)
        .withColumn("session", count_if("follows_gap").over(window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )


def _peak_sort_key(concurrency: Column, timestamp: Column) -> Column:
    """Build a sort key that orders by concurrency descending, then timestamp ascending."""
    return struct((-concurrency).alias("most_first"), timestamp.alias("at"))


def _first_day() -> Column:
    return col("begins").cast("date")


def _last_day() -> Column:
    return micros_to_date(epoch_micros("ends") - 1)
