"""Rank visits for fraud review by how anomalous they are relative to caregiver and agency baselines.

Each signal is a surprisal in nats, roughly the negative log of the event's frequency in the baseline.
The scores are therefore additive, and an agency that always copies the schedule is not flagged for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import MICROS_PER_MINUTE, trunc_div
from caretally.operators.rows import concat_matching_labels
from caretally.quality.stored import overlapping_visits
from caretally.reports.documentation import normalized_note
from caretally.workspace import keeps_only_result, materialize

MAX_SURPRISAL = 8.0
"""Cap on each signal's score, so that several anomalies outrank a single forgotten clock-out."""

MIN_REASON_SURPRISAL = 2.5
"""Minimum score for a signal to be listed as a reason, corresponding to about a one-in-twelve event."""

BASELINE_LIMIT_MINUTES = 120
"""Deviations are clipped to this limit in a caregiver's baseline, so that outliers cannot mask themselves."""

PRIOR_VISITS = 5
PRIOR_SPREAD_MINUTES = 15
"""Prior that smooths short histories: the number of zero-mean pseudo-visits and their standard deviation."""

PASTED_NOTE_THRESHOLD = 3

_TIMING_COLUMNS = ("arrival", "length")
_CLOCK_METHOD_KEY = ["agency_id", "methods"]
_FLAG_COLUMNS = (
    "copied_schedule",
    "broken_clock",
    "pasted_note",
    "overlap",
    "other_employer",
)


def score_suspicious_visits(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Return every visit that has a clock time with its anomaly `score` and `reasons`, highest score first."""
    return _scores(visits, caregivers).orderBy(desc("score"), "carelog_id")


@keeps_only_result
def _scores(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    features = materialize(_build_visit_features(visits, caregivers), "visit-facts")
    caregiver_baselines = materialize(
        _compute_caregiver_baselines(features), "caregiver-habits"
    )
    agency_baselines = materialize(
        _compute_agency_baselines(features), "agency-customs"
    )
    signals = {f"unusual_{name}": _timing_surprisal(name) for name in _TIMING_COLUMNS}
    signals["missing_note"] = _event_surprisal(
        col("no_note"), col("own_no_note"), col("own_visits")
    )
    signals["rare_clock_method"] = _event_surprisal(
        lit(True), col("method_visits"), col("usual_method_visits")
    )
    signals |= {
        flag: _event_surprisal(col(flag), col(f"agency_{flag}"), col("agency_visits"))
        for flag in _FLAG_COLUMNS
    }
    capped_scores = {
        f"{name}_score": least(zeroifnull(value), lit(MAX_SURPRISAL))
        for name, value in signals.items()
    }
    return (
        features.join(caregiver_baselines, "caregiver_id")
        .join(agency_baselines, _CLOCK_METHOD_KEY)
        .withColumns(capped_scores)
        .select(
            "carelog_id",
            "caregiver_id",
            "agency_id",
            visit.START,
            sum(map(col, capped_scores)).alias("score"),
            concat_matching_labels(
                {name: col(f"{name}_score") >= MIN_REASON_SURPRISAL for name in signals}
            ).alias("reasons"),
        )
    )


def _build_visit_features(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Build a narrow feature row per clocked visit: timing deviations in minutes, clock methods and flags."""
    clocked_visits = materialize(
        visits.filter(coalesce(visit.CLOCK_IN, visit.CLOCK_OUT).isNotNull()).select(
            "carelog_id",
            "caregiver_id",
            "agency_id",
            visit.START,
            trunc_div(visit.arrival_delay(), MICROS_PER_MINUTE).alias("arrival"),
            trunc_div(
                visit.actual_duration() - visit.scheduled_duration(), MICROS_PER_MINUTE
            ).alias("length"),
            array("clock_in_method", "clock_out_method")
            .cast("string")
            .alias("methods"),
            visit.clock_times_match_schedule().alias("copied_schedule"),
            (~visit.is_valid().eqNullSafe(True)).alias("broken_clock"),
            when(
                visit.is_documented(), xxhash64("caregiver_id", normalized_note())
            ).alias("own_note"),
        ),
        "clocked-visits",
    )
    duplicate_notes = (
        clocked_visits.groupBy("own_note")
        .count()
        .filter(col("count") >= PASTED_NOTE_THRESHOLD)
    )
    return (
        clocked_visits.join(
            materialize(duplicate_notes, "pasted-notes"), "own_note", "left"
        )
        .join(
            caregivers.select("caregiver_id", col("agency_id").alias("employer")),
            "caregiver_id",
            "left",
        )
        .join(overlapping_visits(visits).drop("caregiver_id"), "carelog_id", "left")
        .withColumns(
            {
                "no_note": col("own_note").isNull(),
                "pasted_note": col("count").isNotNull(),
                "overlap": col("overlapping_visits").isNotNull(),
                "other_employer": ~col("employer").eqNullSafe(col("agency_id")),
            }
        )
        .drop("own_note", "count", "overlapping_visits", "employer")
    )


def _compute_caregiver_baselines(features: DataFrame) -> DataFrame:
    aggregates = [
        count("*").alias("own_visits"),
        count_if("no_note").alias("own_no_note"),
    ]
    for name in _TIMING_COLUMNS:
        clipped = when(
            F.abs(name) > BASELINE_LIMIT_MINUTES, signum(name) * BASELINE_LIMIT_MINUTES
        ).otherwise(col(name))
        effective_count = count(name) + PRIOR_VISITS
        mean = F.sum(clipped) / effective_count
        mean_square = (
            F.sum(clipped * clipped) + PRIOR_VISITS * PRIOR_SPREAD_MINUTES**2
        ) / effective_count
        aggregates += [
            mean.alias(f"usual_{name}"),
            sqrt(mean_square - mean * mean + 1).alias(f"{name}_spread"),
        ]
    return features.groupBy("caregiver_id").agg(*aggregates)


def _compute_agency_baselines(features: DataFrame) -> DataFrame:
    agency_window = Window.partitionBy("agency_id")
    return features.groupBy(*_CLOCK_METHOD_KEY).agg(
        count("*").alias("method_visits"),
        F.max(count("*")).over(agency_window).alias("usual_method_visits"),
        F.sum(count("*")).over(agency_window).alias("agency_visits"),
        *[
            F.sum(count_if(flag)).over(agency_window).alias(f"agency_{flag}")
            for flag in _FLAG_COLUMNS
        ],
    )


def _timing_surprisal(column: str) -> Column:
    """Return a timing's surprisal under a heavy-tailed caregiver baseline (Student's t, 3 degrees of freedom)."""
    z_score = (col(column) - col(f"usual_{column}")) / col(f"{column}_spread")
    return 2 * log1p(z_score * z_score / 3)


def _event_surprisal(
    occurred: Column, event_count: Column, reference_count: Column
) -> Column:
    return when(occurred, log(reference_count / event_count))
