"""Cluster caregivers by working pattern with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from caretally.functions import visits as visit
from caretally.functions.exact import exact_sum, micros_to_hours
from caretally.workspace import materialize

FEATURE_COLUMNS = ("missed_share", "late_share", "documented_share", "mean_hours")


def build_caregiver_features(visits: DataFrame) -> DataFrame:
    """Compute each caregiver's shares of missed, late and documented visits, and mean hours per valid visit."""
    visit_count = count("*")
    mean_duration = try_divide(exact_sum("duration").cast("double"), count("duration"))
    return (
        visits.withColumn("duration", when(visit.is_valid(), visit.actual_duration()))
        .groupBy("caregiver_id")
        .agg(
            (count_if(visit.is_missed()) / visit_count).alias("missed_share"),
            (count_if(visit.is_late()) / visit_count).alias("late_share"),
            (count_if(visit.is_documented()) / visit_count).alias("documented_share"),
            micros_to_hours(zeroifnull(mean_duration)).alias("mean_hours"),
        )
    )


def segment_caregivers(
    visits: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each caregiver's features and `segment`, clustering on standardised features.

    Segments are numbered from the lowest share of missed visits to the highest.
    """
    features = materialize(build_caregiver_features(visits), "working-patterns")
    feature_stats = features.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURE_COLUMNS]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))

    vectorized = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(vectorized)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectorized).select(
        *features.columns, get(segment_ids, "prediction").alias("segment")
    )
