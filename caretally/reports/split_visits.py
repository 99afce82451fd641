"""Reports on split visits. Child visits are identified by `parent_id` because the `split` flag is unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, count_if, explode

from caretally.functions import visits as visit
from caretally.functions.exact import exact_sum, micros_to_hours
from caretally.operators.graphs import trace_roots
from caretally.reports.common import with_duration


def split_visit_roots(visits: DataFrame) -> DataFrame:
    """Resolve each child visit's root and depth. `link_status` flags dangling parent references and cycles."""
    roots = trace_roots(
        visits.select(col("carelog_id").alias("node"), col("parent_id").alias("parent"))
    )
    return roots.select(
        col("node").alias("carelog_id"),
        col("status").alias("link_status"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
    )


def split_visit_totals(visits: DataFrame) -> DataFrame:
    """Return the overall time span and hours of each split visit, across the root and all its descendants."""
    descendants = split_visit_roots(visits).filter(col("depth") > 0)
    members = descendants.select(
        explode(array("carelog_id", "root_id")).alias("carelog_id"), "root_id"
    ).distinct()
    return (
        with_duration(visits.join(members, "carelog_id"))
        .groupBy("root_id")
        .agg(
            count("*").alias("pieces"),
            count_distinct("caregiver_id").alias("caregiver_count"),
            count_if(visit.is_completed()).alias("completed_pieces"),
            F.min(visit.START).alias("first_start"),
            F.max(visit.END).alias("last_end"),
            micros_to_hours(exact_sum("duration")).alias("hours"),
        )
    )
