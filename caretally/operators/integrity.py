"""Unique key and foreign key checks on `caregiver_id`, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from caretally.operators.keys import with_match_flag
from caretally.schema import Table
from caretally.workspace import materialize


def find_unknown_caregivers(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Return the caregiver_ids that visits reference but that have no profile.

    Unlike the set of all known IDs, the result is normally small enough to join to visits without a shuffle.
    """
    referenced_ids = visits.select("caregiver_id").distinct()
    return materialize(
        referenced_ids.join(caregivers, "caregiver_id", "left_anti"),
        "unknown-caregivers",
    )


def drop_orphan_visits(
    visits: DataFrame, caregivers: DataFrame, named: DataFrame | None = None
) -> DataFrame:
    """Return the visits of known caregivers, skipping the join if there are no orphans.

    To avoid an extra scan of the visits, pass a smaller table with every caregiver_id they reference as `named`.
    """
    unknown_ids = find_unknown_caregivers(
        visits if named is None else named, caregivers
    )
    return (
        visits
        if unknown_ids.isEmpty()
        else visits.join(unknown_ids, "caregiver_id", "left_anti")
    )


def count_caregiver_id_references(
    new_rows: DataFrame, caregivers: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each caregiver_id in the new rows with its row count (`claims`), `is_stored` flag and any `aggregates`.

    Rows are aggregated before the join, so a hot key such as a shared login is looked up only once.
    """
    reference_counts = new_rows.groupBy("caregiver_id").agg(
        count("*").alias("claims"), *aggregates
    )
    return with_match_flag(reference_counts, caregivers, "caregiver_id", "is_stored")


def with_stored_flag(reference_counts: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Add an `is_stored` flag. `stored_ids` must be distinct and include every stored caregiver_id that is referenced."""
    flagged = reference_counts.join(
        stored_ids.withColumn("is_stored", lit(True)), "caregiver_id", "left"
    )
    return flagged.withColumn("is_stored", col("is_stored").isNotNull())


def is_key_violation(table: Table) -> Column:
    """Flag `count_caregiver_id_references` rows that violate the unique key (profiles) or foreign key (visits)."""
    return col("is_stored") | (col("claims") > 1) if table.unique else ~col("is_stored")


def describe_key_violation(table: Table) -> str:
    return (
        "claim a caregiver_id that another profile holds"
        if table.unique
        else "name an unknown caregiver"
    )
