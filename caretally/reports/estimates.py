"""Approximate reports that use sketches and sampling to trade a small, known error for a much cheaper job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from caretally.functions import visits as visit
from caretally.functions.exact import micros_to_minutes
from caretally.operators.sampling import stratified_sample
from caretally.reports.common import valid_visits
from caretally.reports.durations import duration_category
from caretally.workspace import materialize

HLL_PRECISION = 14
"""At this precision, an HLL sketch takes at most 16 kB and has a standard error of 0.8%."""

SKETCH_BUCKETS = 256
"""Number of intermediate merge buckets. Keeps one task from receiving every sketch and bounds the candidate count."""


def approx_duration_percentiles(
    visits: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p10, p50 and p90 visit duration per booking agency and overall, in a single pass."""
    percentiles = (10, 50, 90)
    return (
        _build_duration_sketches(valid_visits(visits), ["agency_id"], rank_error)
        .rollup("agency_id")
        .agg(
            when(grouping("agency_id") == 0, "agency").otherwise("all").alias("level"),
            F.sum("visits").alias("valid_visits"),
            _merged_percentiles(percentiles, rank_error).alias("estimates"),
        )
        .select(
            "level",
            "agency_id",
            "valid_visits",
            *[
                micros_to_minutes(get("estimates", i)).alias(f"p{percentile}_minutes")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_duration_outliers(
    visits: DataFrame, low: int = 10, high: int = 90, rank_error: float = 0.0002
) -> DataFrame:
    """Return valid visits with a duration outside the `low` and `high` percentiles, estimated by a single-pass sketch."""
    valid_df = valid_visits(visits)
    cutoffs_df = _build_duration_sketches(valid_df, [], rank_error).agg(
        _merged_percentiles([low, high], rank_error)
    )
    low_cutoff, high_cutoff = cutoffs_df.first()[0] or (None, None)
    return valid_df.filter(~col("duration").between(low_cutoff, high_cutoff)).select(
        "carelog_id",
        "caregiver_id",
        micros_to_minutes(col("duration")).alias("duration_minutes"),
        duration_category(col("duration"), low_cutoff, high_cutoff).alias(
            "duration_category"
        ),
        micros_to_minutes(lit(low_cutoff)).alias("low_cutoff"),
        micros_to_minutes(lit(high_cutoff)).alias("high_cutoff"),
    )


def daily_staff_sketches(visits: DataFrame) -> DataFrame:
    """Count clocked-in visits and build a mergeable HLL sketch of their caregivers, per booking franchisor and day."""
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    return (
        visits.filter(~visit.is_missed())
        .groupBy("franchisor_id", visit.visit_day().alias("visit_day"))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg(xxhash64("caregiver_id"), HLL_PRECISION).alias("staff"),
        )
    )


def approx_working_caregivers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct caregivers per franchisor by week, month and all time, using only `daily_staff_sketches` output."""
    periods_expr = "stack(3, 'week', trunc(visit_day, 'week'), 'month', trunc(visit_day, 'month'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("franchisor_id", "grain", "period_start")
        .agg(
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("staff")).alias("working_caregivers"),
        )
    )


def stock_notes(visits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the trimmed notes that account for at least `min_share` of all notes.

    A frequent-items sketch over the note hashes selects candidates, and a second scan counts only
    those. The long tail of unique notes is never shuffled, and the resulting counts are exact.
    """
    notes = visits.filter(visit.is_documented()).select(
        trim("documentation").alias("note")
    )
    notes = notes.withColumn("hash", xxhash64("note"))
    # A globally frequent note is frequent in at least one bucket. The sketch error there is less than
    # half of `min_share`, so the note is among that bucket's top 2 / `min_share` items.
    top_k = math.ceil(2 / min_share)
    candidates = (
        notes.groupBy(_sketch_bucket())
        .agg(expr(f"approx_top_k(hash, {top_k}, {4 * top_k}) AS frequent"))
        .select(explode("frequent.item").alias("hash"), lit(True).alias("is_candidate"))
        .distinct()
    )
    note_counts = (
        notes.join(broadcast(candidates), "hash", "left")
        .groupBy(when(col("is_candidate"), col("note")).alias("note"))
        .agg(count("*").alias("estimated_visits"))
    )
    note_counts = materialize(note_counts, "note-counts")
    threshold = Fraction(str(min_share))
    total_notes = note_counts.agg(F.sum("estimated_visits")).scalar()
    is_frequent = (
        col("estimated_visits") * threshold.denominator
        >= total_notes * threshold.numerator
    )
    return note_counts.filter(col("note").isNotNull() & is_frequent)


def audit_sample(visits: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of completed visits, stratified by booking agency, for manual review."""
    completed_visits = visits.filter(visit.is_completed()).select(
        "carelog_id", "agency_id", "caregiver_id", visit.START
    )
    sample = stratified_sample(
        completed_visits, ["agency_id"], "carelog_id", one_in, seed
    )
    return sample.withColumnRenamed("stratum_rows", "agency_visits")


def _sketch_bucket() -> Column:
    return pmod(spark_partition_id(), lit(SKETCH_BUCKETS)).alias("part")


def _build_duration_sketches(
    valid_df: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Build a KLL `sketch` per group and bucket. Each scan task builds a partial sketch, and these are merged in two stages."""
    sketch = kll_sketch_agg_bigint("duration", _sketch_size(rank_error))
    return valid_df.groupBy(*keys, _sketch_bucket()).agg(
        count("*").alias("visits"), sketch.alias("sketch")
    )


def _merged_percentiles(percentiles: Sequence[int], rank_error: float) -> Column:
    merged_sketch = kll_merge_agg_bigint("sketch", _sketch_size(rank_error))
    return when(
        count("*") > 0,
        kll_sketch_get_quantile_bigint(
            merged_sketch, lit([p / 100 for p in percentiles])
        ),
    )


def _sketch_size(rank_error: float) -> int:
    """Return the KLL sketch size k for `rank_error`. The probability of an error above 4 / k is well below 0.1%."""
    return math.ceil(4 / rank_error)
