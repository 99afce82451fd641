"""Visit documentation quality reports. Lengths are in code points, and trimming removes spaces only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    when,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import rounded_percent, rounded_ratio
from caretally.operators.rows import sort_computed, filter_without_pushdown
from caretally.reports.common import (
    IDENTITY_COLUMNS,
    aggregate_by_caregiver,
    with_identity,
)

# Grading thresholds, and the length limits and substrings that the audit checks.
CONSISTENT_PERCENT = 80
DETAILED_LENGTH = 100
SHORT_NOTE_THRESHOLD = 10
LONG_NOTE_THRESHOLD = 1000
REPETITIVE_PHRASES = ("performed performed", "completed completed", "provided provided")
MARKUP_CHARACTERS = ("<", "&")

_WHITESPACE_PATTERN = r"[ \t\r\n]++"


def note_aggregates() -> list[Column]:
    """Return aggregates for the number of `documented` visits and the total untrimmed note length in `characters`."""
    return [
        count_if(visit.is_documented()).alias("documented"),
        zeroifnull(F.sum(length("documentation"))).alias("characters"),
    ]


def documentation_grade(
    consistent_percent: int = CONSISTENT_PERCENT, detailed_length: int = DETAILED_LENGTH
) -> Column:
    """Derive the grade from `total_visits` and the `note_aggregates` columns, using unrounded values."""
    is_consistent = col("documented") * 100 >= col("total_visits") * consistent_percent
    is_detailed = col("characters") >= col("total_visits") * detailed_length
    return (
        when(is_consistent & is_detailed, "Consistently Detailed")
        .when(is_consistent, "Consistent")
        .when(is_detailed, "Detailed When Present")
        .otherwise("Needs Improvement")
    )


def documentation_grades(
    visits: DataFrame,
    caregivers: DataFrame,
    consistent_percent: int = CONSISTENT_PERCENT,
    detailed_length: int = DETAILED_LENGTH,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Grade caregivers by the percentage of visits with a note and by the mean note length over all visits."""
    totals = aggregate_by_caregiver(visits, *note_aggregates(), totals=totals)
    sort_order = desc("documentation_consistency_percent"), desc(
        "avg_documentation_length"
    )
    return (
        with_identity(totals, caregivers)
        .select(
            *IDENTITY_COLUMNS,
            "total_visits",
            col("documented").alias("visits_with_documentation"),
            rounded_percent(col("documented"), col("total_visits")).alias(
                "documentation_consistency_percent"
            ),
            rounded_ratio(col("characters"), col("total_visits")).alias(
                "avg_documentation_length"
            ),
            documentation_grade(consistent_percent, detailed_length).alias(
                "documentation_quality_category"
            ),
        )
        .transform(sort_computed, *sort_order, "caregiver_id")
    )


def with_trimmed_length(visits: DataFrame) -> DataFrame:
    """Add the `trimmed_length` of the note, which is 0 if the note is null."""
    return visits.withColumn(
        "trimmed_length", zeroifnull(length(trim("documentation")))
    )


def audit_aggregates(
    short_threshold: int = SHORT_NOTE_THRESHOLD,
    long_threshold: int = LONG_NOTE_THRESHOLD,
) -> list[Column]:
    """Return aggregates that count the notes with each issue, aliased by issue label. Requires `with_trimmed_length`."""
    note = col("documentation")
    trimmed_length = col("trimmed_length")
    rules = {
        "Empty or Missing Documentation": trimmed_length == 0,
        f"Unusually Short Documentation (<{short_threshold} characters)": trimmed_length.between(
            1, short_threshold - 1
        ),
        f"Unusually Long Documentation (>{long_threshold} characters)": length(note)
        > long_threshold,
        "Suspicious Repetitive Patterns": greatest(
            *map(note.contains, REPETITIVE_PHRASES)
        ),
        "Contains HTML or Special Characters": greatest(
            *map(note.contains, MARKUP_CHARACTERS)
        ),
    }
    return [count_if(rule).alias(label) for label, rule in rules.items()]


def documentation_audit(
    visits: DataFrame,
    short_threshold: int = SHORT_NOTE_THRESHOLD,
    long_threshold: int = LONG_NOTE_THRESHOLD,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Count the notes that are empty, short, long, repetitive or contain markup, in a single scan.

    Always returns five rows, and a note may count in several. If given, per-caregiver `totals` are summed instead.
    """
    counts = with_trimmed_length(visits).agg(
        count("*").alias("total_visits"),
        *audit_aggregates(short_threshold, long_threshold),
    )
    if totals is not None:
        counts = totals.agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in counts.columns]
        )
    percentage = rounded_percent(col("occurrences"), col("total_visits"))
    return (
        counts.unpivot("total_visits", None, "data_quality_issue", "occurrences")
        .select(
            "data_quality_issue",
            "occurrences",
            percentage.alias("percentage_of_total_visits"),
        )
        .orderBy(desc("occurrences"), "data_quality_issue")
    )


def normalized_note() -> Column:
    """Lowercase the note and normalize its whitespace so that copy-pasted notes compare equal."""
    # Substring checks are much cheaper than the regex replacement, which most notes do not need.
    note = col("documentation")
    has_irregular_whitespace = greatest(*map(note.contains, ("  ", "\t", "\r", "\n")))
    return lower(
        trim(
            when(
                has_irregular_whitespace, regexp_replace(note, _WHITESPACE_PATTERN, " ")
            ).otherwise(note)
        )
    )


def copied_notes(
    visits: DataFrame, min_length: int = 10, min_days: int = 3
) -> DataFrame:
    """Return notes that a caregiver used on at least `min_days` distinct days, ignoring case and spacing."""
    notes = visits.filter(col("documentation").isNotNull()).withColumn(
        "note", normalized_note()
    )
    return (
        filter_without_pushdown(notes, length("note") >= min_length)
        .groupBy("caregiver_id", "note")
        .agg(
            count("*").alias("visits"),
            # The set is bounded by the number of calendar days, and unlike count_distinct it shuffles the notes only once.
            size(collect_set(visit.visit_day())).cast("bigint").alias("days_used"),
            F.min(visit.START).alias("first_start"),
            F.max(visit.START).alias("last_start"),
        )
        .filter(col("days_used") >= min_days)
    )


def doubled_words(visits: DataFrame) -> DataFrame:
    """Return each word that appears twice in a row in a note, with its distinct visit and caregiver counts."""
    # Cheap prefilter with no false negatives: either the repeated word is ASCII, so a case-insensitive
    # backreference matches it, or the note contains a non-ASCII letter.
    prefilter_pattern = rf"(?i:(?<![a-z])([a-z]++){_WHITESPACE_PATTERN}\1(?![a-z]))|[\p{{L}}&&\P{{ASCII}}]"
    bigram_pattern = rf"(?=(\p{{L}}++{_WHITESPACE_PATTERN}\p{{L}}++)?)\p{{L}}++"
    bigrams = (
        visits.filter(col("documentation").rlike(prefilter_pattern))
        .withColumn(
            "pair", explode(regexp_extract_all("documentation", lit(bigram_pattern), 1))
        )
        .select(
            "carelog_id",
            "caregiver_id",
            split(lower("pair"), _WHITESPACE_PATTERN).alias("words"),
        )
    )
    return (
        filter_without_pushdown(bigrams, get("words", 0) == get("words", 1))
        .groupBy(get("words", 0).alias("word"))
        .agg(
            count_distinct("carelog_id").alias("visits"),
            count_distinct("caregiver_id").alias("caregiver_count"),
        )
    )
