"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from caretally.functions.exact import trunc_div
from caretally.operators.running import with_preceding_totals
from caretally.workspace import materialize

BUCKET_BITS = 6


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / `one_in`) rows from each stratum of n rows, and add n as `stratum_rows`.

    Selects the rows with the lowest hash of the unique `id_col`, so the result is independent of row order
    and partitioning. A 64-bucket histogram of the hashes identifies the buckets needed to reach the
    sample size, and only the rows in those buckets are ranked.
    """
    id_hash = xxhash64(lit(seed), id_col)
    hashed = df.withColumns(
        {
            "_draw": id_hash,
            "_bucket": shiftright(id_hash, 64 - BUCKET_BITS),
            "_rows": lit(1),
        }
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = trunc_div(col("stratum_rows") + one_in - 1, one_in)
    cutoff_buckets = (
        hashed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_reached", F.sum("count").over(stratum_window.orderBy("_bucket")))
        .filter(col("_reached") >= sample_size)
        .groupBy(*strata, "stratum_rows")
        .agg(F.min("_bucket").alias("_last_bucket"))
    )
    candidates = hashed.join(
        materialize(cutoff_buckets, "sample-buckets"), list(strata)
    ).filter("_bucket <= _last_bucket")
    ranked = with_preceding_totals(
        materialize(candidates, "sample-candidates"),
        strata,
        ["_draw", id_col],
        sums=["_rows"],
    )
    return ranked.filter(col("_rows_before") < sample_size).select(
        *df.columns, "stratum_rows"
    )
