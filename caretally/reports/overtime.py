"""Overtime reports by caregiver, agency, week and visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, desc

from caretally.functions import visits as visit
from caretally.functions.exact import (
    MICROS_PER_HOUR,
    WIDE_INTEGER,
    elapsed_micros,
    micros_to_hours,
    rounded_percent,
    rounded_ratio,
)
from caretally.functions.visits import OVERTIME_THRESHOLD_HOURS, overtime
from caretally.operators.intervals import split_by_week, trim_overlaps
from caretally.operators.rows import sort_computed
from caretally.operators.running import with_preceding_totals
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver_week,
    to_clocked_spans,
    with_identity,
)
from caretally.workspace import materialize


def weekly_overtime(
    visits: DataFrame,
    caregivers: DataFrame,
    full_week_hours: float = OVERTIME_THRESHOLD_HOURS,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Return overtime frequency and total hours for caregivers with at least one overtime week.

    A week counts as worked if it has any visit, even one that was never clocked. Pass `weeks` to
    reuse a precomputed `aggregate_by_caregiver_week` result for the visits.
    """
    weeks = aggregate_by_caregiver_week(visits) if weeks is None else weeks
    totals = (
        weeks.withColumn("overtime", overtime(col("worked"), full_week_hours))
        .groupBy("caregiver_id")
        .agg(
            count("*").alias("weeks"),
            count_if(col("overtime") > 0).alias("weeks_with_overtime"),
            F.sum("worked").alias("worked"),
            F.max("worked").alias("busiest"),
            F.sum("overtime").alias("overtime"),
        )
        .filter(col("weeks_with_overtime") > 0)
    )
    return (
        with_identity(totals, caregivers)
        .select(
            *IDENTITY_COLUMNS,
            col("weeks").alias("total_weeks_worked"),
            "weeks_with_overtime",
            rounded_percent(col("weeks_with_overtime"), col("weeks")).alias(
                "overtime_frequency_percent"
            ),
            rounded_ratio(col("worked"), col("weeks"), MICROS_PER_HOUR).alias(
                "avg_weekly_hours"
            ),
            rounded_ratio(col("busiest"), unit=MICROS_PER_HOUR).alias(
                "max_weekly_hours"
            ),
            rounded_ratio(col("overtime"), unit=MICROS_PER_HOUR).alias(
                "total_overtime_hours"
            ),
        )
        .transform(
            sort_computed,
            desc("total_overtime_hours"),
            desc("overtime_frequency_percent"),
            "caregiver_id",
        )
    )


def agency_overtime(
    visits: DataFrame,
    caregivers: DataFrame,
    full_week_hours: float = OVERTIME_THRESHOLD_HOURS,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Return hours per caregiver and the number of weeks over capacity for each employing agency.

    Capacity is `full_week_hours` for every caregiver who has a visit at any time, not only in that week.
    Pass `weeks` to reuse a precomputed `aggregate_by_caregiver_week` result for the visits.
    """
    weeks = aggregate_by_caregiver_week(visits) if weeks is None else weeks
    # Count each caregiver only in their first week, so one aggregation yields both headcount and hours.
    first_week = F.min("week_start").over(Window.partitionBy("caregiver_id"))
    weeks = weeks.withColumn("is_first_week", col("week_start") == first_week)
    agency_weeks = (
        with_identity(weeks, caregivers)
        .groupBy("agency_id", "week_start")
        .agg(
            count_if("is_first_week").alias("starters"),
            F.sum("visits").alias("visits"),
            F.sum("worked").alias("worked"),
        )
        .withColumn(
            "total_caregivers", F.sum("starters").over(Window.partitionBy("agency_id"))
        )
    )
    capacity = col("total_caregivers").cast("decimal(20,0)") * round(
        full_week_hours * MICROS_PER_HOUR
    )
    return (
        agency_weeks.groupBy("agency_id", "total_caregivers")
        .agg(
            rounded_ratio(F.sum("worked"), unit=MICROS_PER_HOUR).alias(
                "total_hours_worked"
            ),
            F.sum("visits").alias("total_visits"),
            rounded_ratio(
                F.sum("worked"), col("total_caregivers"), MICROS_PER_HOUR
            ).alias("avg_hours_per_caregiver"),
            count_if(col("worked") > capacity).alias("weeks_with_agency_overtime"),
        )
        .orderBy(desc("avg_hours_per_caregiver"), "agency_id")
    )


def overtime_weeks(
    visits: DataFrame, full_week_hours: float = OVERTIME_THRESHOLD_HOURS
) -> DataFrame:
    """Return the caregiver weeks that exceed `full_week_hours`, with the excess in microseconds as `overtime`."""
    weeks = aggregate_by_caregiver_week(visits).withColumn(
        "overtime", overtime(col("worked"), full_week_hours)
    )
    return weeks.filter(col("overtime") > 0)


def overtime_streaks(
    visits: DataFrame,
    min_weeks: int = 3,
    full_week_hours: float = OVERTIME_THRESHOLD_HOURS,
) -> DataFrame:
    """Return each caregiver's streaks of at least `min_weeks` consecutive overtime weeks."""
    # Gaps and islands: subtracting `row_number` weeks maps consecutive weeks to the same date.
    row_number = F.row_number().over(
        Window.partitionBy("caregiver_id").orderBy("week_start")
    )
    return (
        overtime_weeks(visits, full_week_hours)
        .withColumn("streak", date_sub("week_start", row_number * 7))
        .groupBy("caregiver_id", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("weeks"),
            micros_to_hours(F.sum("overtime")).alias("overtime_hours"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("streak")
    )


def overtime_concentration(
    visits: DataFrame,
    caregivers: DataFrame,
    full_week_hours: float = OVERTIME_THRESHOLD_HOURS,
) -> DataFrame:
    """Return each caregiver's share of their agency's overtime and their rank on the overall Pareto curve.

    `cumulative_share` includes every caregiver with at least as much overtime, so ties get the same value.
    """
    totals = (
        overtime_weeks(visits, full_week_hours)
        .groupBy("caregiver_id")
        .agg(F.sum("overtime").alias("overtime"))
    )
    totals = materialize(
        with_identity(totals, caregivers).drop("caregiver_name"), "overtime-totals"
    )
    agency_totals = totals.groupBy("agency_id").agg(
        F.sum("overtime").cast("double").alias("agency_overtime")
    )
    total_overtime = totals.agg(F.sum("overtime").cast("double")).scalar()
    distribution = (
        totals.groupBy("overtime")
        .agg(count("*").alias("people"), F.sum("overtime").alias("amount"))
        .withColumn("most_first", -col("overtime"))
    )
    pareto_curve = with_preceding_totals(
        distribution, [], ["most_first"], sums=["people", "amount"]
    )
    return (
        totals.join(pareto_curve, "overtime")
        .join(agency_totals, "agency_id")
        .select(
            "caregiver_id",
            "agency_id",
            micros_to_hours(col("overtime")).alias("overtime_hours"),
            (col("overtime").cast("double") / col("agency_overtime")).alias(
                "share_of_agency"
            ),
            (col("people_before") + 1).alias("place"),
            (
                (col("amount_before") + col("amount")).cast("double") / total_overtime
            ).alias("cumulative_share"),
        )
    )


def overtime_by_visit(
    visits: DataFrame, full_week_hours: float = OVERTIME_THRESHOLD_HOURS
) -> DataFrame:
    """Return the visits that changed their week's overtime, accumulating hours in scheduled order.

    A negative duration can reduce overtime, so a week's rows always sum to its total overtime.
    """
    clocked_visits = visits.filter(col(visit.CLOCK_IN) != col(visit.CLOCK_OUT)).select(
        "carelog_id",
        "caregiver_id",
        visit.START,
        visit.visit_week().alias("week_start"),
        visit.actual_duration().cast("decimal(18,0)").alias("duration"),
    )
    running_totals = with_preceding_totals(
        clocked_visits,
        ["caregiver_id", "week_start"],
        [visit.START, "carelog_id"],
        sums=["duration"],
    )
    worked_before = col("duration_before").cast(WIDE_INTEGER)
    worked_after = worked_before + col("duration")
    overtime_delta = overtime(worked_after, full_week_hours) - overtime(
        worked_before, full_week_hours
    )
    return running_totals.filter(overtime_delta != 0).select(
        "carelog_id",
        "caregiver_id",
        "week_start",
        micros_to_hours(worked_after).alias("running_hours"),
        micros_to_hours(overtime_delta).alias("overtime_hours"),
    )


def payable_weekly_hours(
    visits: DataFrame, full_week_hours: float = OVERTIME_THRESHOLD_HOURS
) -> DataFrame:
    """Return weekly payroll hours, counting overlapping time once and splitting visits at week boundaries."""
    disjoint_spans = trim_overlaps(
        to_clocked_spans(visits, "caregiver_id", "carelog_id"),
        ["caregiver_id"],
        "carelog_id",
    )
    worked_micros = F.sum(elapsed_micros("begins", "ends"))
    overtime_micros = overtime(worked_micros, full_week_hours)
    return (
        split_by_week(disjoint_spans)
        .groupBy("caregiver_id", "week_start")
        .agg(
            micros_to_hours(worked_micros).alias("worked_hours"),
            micros_to_hours(worked_micros - overtime_micros).alias("regular_hours"),
            micros_to_hours(overtime_micros).alias("overtime_hours"),
        )
    )
