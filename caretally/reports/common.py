"""Transformations shared by several reports.

Reports aggregate visits to one row per caregiver before joining the caregivers table. This avoids
join key skew, and neither side needs to be small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from caretally.functions import visits as visit
from caretally.functions.exact import exact_sum
from caretally.operators.keys import filter_to_batch_keys

IDENTITY_COLUMNS = ("caregiver_id", "caregiver_name", "agency_id")


def with_identity(df: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Add the caregiver's name and agency. The inner join drops rows with an unknown caregiver."""
    identities = caregivers.select(
        "caregiver_id", visit.caregiver_name().alias("caregiver_name"), "agency_id"
    )
    return df.join(identities, "caregiver_id")


def select_referenced_caregivers(df: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Return the caregivers referenced by `df`, with only the columns that `with_identity` reads."""
    return filter_to_batch_keys(
        caregivers.select("caregiver_id", "first_name", "last_name", "agency_id"),
        df,
        ["caregiver_id"],
    )


def aggregate_by_caregiver(
    visits: DataFrame, *aggregates: Column, totals: DataFrame | None = None
) -> DataFrame:
    """Compute `total_visits` and any additional aggregates per caregiver.

    Reports that run together can share one scan by passing its result as `totals`, which must contain these
    aggregates, computed from the same visits with the same thresholds.
    """
    aggregated = visits.groupBy("caregiver_id").agg(
        count("*").alias("total_visits"), *aggregates
    )
    return aggregated if totals is None else totals.select(*aggregated.columns)


def with_duration(visits: DataFrame) -> DataFrame:
    """Add `duration`, the microseconds from clock-in to clock-out."""
    return visits.withColumn("duration", visit.actual_duration())


def valid_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that have a positive `duration`."""
    return with_duration(visits.filter(visit.is_valid()))


def aggregate_by_caregiver_week(visits: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `visits`, `worked` (in microseconds) and any additional aggregates per caregiver and week.

    A visit's entire duration, even if negative, is attributed to the week of its scheduled start.
    """
    return (
        with_duration(visits)
        .groupBy("caregiver_id", visit.visit_week().alias("week_start"))
        .agg(
            count("*").alias("visits"),
            exact_sum("duration").alias("worked"),
            *aggregates,
        )
    )


def to_clocked_spans(visits: DataFrame, *columns: str) -> DataFrame:
    """Return valid visits as intervals from `begins` (clock-in) to `ends` (clock-out), with the given columns."""
    return visits.filter(visit.is_valid()).select(
        *columns,
        col(visit.CLOCK_IN).alias("begins"),
        col(visit.CLOCK_OUT).alias("ends"),
    )
