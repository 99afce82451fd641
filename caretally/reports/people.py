"""Entity resolution: find profiles that belong to the same person and report overtime across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    trim,
    when,
)

from caretally.functions.exact import micros_to_hours
from caretally.functions.text import has_content
from caretally.functions.visits import OVERTIME_THRESHOLD_HOURS, overtime
from caretally.operators.graphs import connected_components
from caretally.operators.keys import filter_to_batch_keys
from caretally.operators.similarity import find_similar_pairs
from caretally.reports.common import aggregate_by_caregiver_week
from caretally.workspace import keeps_only_result, materialize

PLACEHOLDER_THRESHOLD = 10
"""A contact shared by more profiles than this is treated as an office number or placeholder, not a personal contact."""

PHONE_DIGITS = 10


def similar_profiles(caregivers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return profile pairs with the same agency and birthday whose names are within `max_edits` edits, ignoring case."""
    normalized_name = lower(concat_ws(" ", trim("first_name"), trim("last_name")))
    candidates = caregivers.filter(
        col("birthday_date").isNotNull()
        & has_content(col("first_name"))
        & has_content(col("last_name"))
    ).select("profile_id", "agency_id", "birthday_date", normalized_name.alias("name"))
    return find_similar_pairs(
        candidates, "profile_id", ["agency_id", "birthday_date"], "name", max_edits
    ).select(
        col("id_a").alias("profile_id_a"),
        col("id_b").alias("profile_id_b"),
        "agency_id",
        col("distance").alias("name_distance"),
    )


@keeps_only_result
def linked_profiles(
    caregivers: DataFrame, placeholder_above: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Return the profiles linked by a shared email address or phone number, directly or transitively.

    Each row has a `person_id`, the lowest caregiver_id in its connected component, and that person's
    number of `profiles` and `agencies`.
    """
    email = when(col("email").contains("@"), lower(trim("email")))
    phone = when(length("digits") >= PHONE_DIGITS, right("digits", lit(PHONE_DIGITS)))
    contacts = (
        caregivers.withColumn("digits", regexp_replace("phone_number", "[^0-9]+", ""))
        .select("caregiver_id", explode(array(email, phone)).alias("contact"))
        .filter(col("contact").isNotNull())
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .count()
        .filter(col("count").between(2, placeholder_above))
    )
    matched_contacts = materialize(
        filter_to_batch_keys(
            contacts, materialize(shared_contacts, "shared-contacts"), ["contact"]
        ),
        "holders",
    )
    # Linking each profile to the contact's lowest caregiver_id yields the same components as linking all pairs.
    min_caregiver_id = F.min("caregiver_id").over(Window.partitionBy("contact"))
    edges = matched_contacts.select(
        col("caregiver_id").alias("a"), min_caregiver_id.alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "caregiver_id")
    members = materialize(
        components.join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id"),
        "members",
    )
    persons = members.groupBy("component").agg(
        F.min("caregiver_id").alias("person_id"),
        count("*").alias("profiles"),
        count_distinct("agency_id").alias("agencies"),
    )
    return members.join(materialize(persons, "persons"), "component").drop(
        "component", "agency_id"
    )


def same_person_profiles(
    caregivers: DataFrame, placeholder_above: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Map every profile to a `person_id`. An unlinked profile uses its own caregiver_id."""
    return (
        caregivers.select("caregiver_id")
        .join(linked_profiles(caregivers, placeholder_above), "caregiver_id", "left")
        .withColumn("person_id", coalesce("person_id", "caregiver_id"))
        .fillna({"profiles": 1, "agencies": 1})
    )


def person_overtime(
    visits: DataFrame,
    caregivers: DataFrame,
    full_week_hours: float = OVERTIME_THRESHOLD_HOURS,
) -> DataFrame:
    """Return the weeks in which a person exceeds `full_week_hours` across two or more profiles.

    `hidden` is true when no single profile exceeds the threshold, so no per-caregiver report shows the overtime.
    """
    return (
        aggregate_by_caregiver_week(visits)
        .join(linked_profiles(caregivers), "caregiver_id")
        .groupBy("person_id", "week_start")
        .agg(
            count("*").alias("working_profiles"),
            F.sum("worked").alias("worked"),
            F.max("worked").alias("most"),
        )
        .filter(
            (col("working_profiles") > 1)
            & (overtime(col("worked"), full_week_hours) > 0)
        )
        .select(
            "person_id",
            "week_start",
            "working_profiles",
            micros_to_hours(col("worked")).alias("weekly_hours"),
            micros_to_hours(overtime(col("worked"), full_week_hours)).alias(
                "overtime_hours"
            ),
            (overtime(col("most"), full_week_hours) == 0).alias("hidden"),
        )
    )
