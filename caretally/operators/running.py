"""Skew-tolerant running totals over ordered groups of any size.

A window function sends an entire group to one task, which fails on a hot key such as a shared login
with a third of all visits. This module range-partitions large groups into slices of consecutive
rows. Each slice runs its own window, offset by the totals of the preceding slices. Small groups are
not split, and every row is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.session import get_shuffle_partitions

SLICE_ROWS = 1_000
"""Mean number of rows per slice, until the number of boundaries reaches its limit."""

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 65_535

_MIN_HASH_VALUE = -(2**63)


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `<name>_before` for each column in `sums` or `maxima`: its sum or maximum over the group's preceding rows.

    With no preceding rows, the sum is 0 and the maximum is null. Empty `keys` treats all rows as one group.
    `keys` and `order_by` must not contain nulls. Rows that tie on both stay in one slice, in arbitrary order.
    """
    agg_funcs = {**{name: F.sum for name in sums}, **{name: F.max for name in maxima}}
    columns = df.columns
    if not keys:
        # Always 0, but not a literal, which Catalyst would constant-fold, leaving a join without a condition.
        df = df.withColumn("_group", F.hash(*order_by).bitwiseAND(0))
        keys = ["_group"]
    sliced = assign_slices(df, keys, order_by, slice_rows)
    partition_cols = [*keys, "_slice", "_is_cut"]
    required_cols = [*keys, *order_by, *agg_funcs]
    # If the slice totals and the window read the same columns, Spark reuses one shuffle for both. Wider rows
    # would be shuffled twice, so their totals are computed from a separate scan.
    if {*df.columns} <= {*required_cols}:
        sliced = totals_input = sliced.repartition(*partition_cols)
    else:
        totals_input = sliced.filter("_is_cut")

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_row_count = count(when(col("_is_cut"), F.hash(*required_cols)))
    # Joining on the individual columns would add a null filter to only one side and prevent shuffle reuse.
    join_key = struct(*partition_cols).alias("_place")
    slice_offsets = (
        totals_input.groupBy(*partition_cols)
        .agg(
            split_row_count.alias("_cut_rows"),
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
        )
        .filter(col("_cut_rows") > 0)
        .select(
            join_key,
            *[
                agg_func(name).over(preceding_slices).alias(f"_{name}")
                for name, agg_func in agg_funcs.items()
            ],
        )
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = sliced.withColumns(
        {
            f"{name}_before": agg_func(name).over(preceding_rows)
            for name, agg_func in agg_funcs.items()
        }
    )
    # Only split groups have offsets, so the broadcast holds at most two rows per boundary.
    return (
        local_totals.select("*", join_key)
        .join(broadcast(slice_offsets), "_place", "left")
        .select(
            *columns,
            *[
                (zeroifnull(f"_{name}") + zeroifnull(f"{name}_before")).alias(
                    f"{name}_before"
                )
                for name in sums
            ],
            *[
                greatest(f"_{name}", f"{name}_before").alias(f"{name}_before")
                for name in maxima
            ],
        )
    )


def assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Assign each row a slice index within its group.

    Boundaries are sampled by hash, so a group is split in proportion to its size regardless of its value
    distribution, and task retries are deterministic. Boundaries affect only partitioning, never the result.
    """
    max_boundaries = min(
        get_shuffle_partitions(df.sparkSession) * BOUNDARIES_PER_PARTITION - 1,
        MAX_BOUNDARIES,
    )
    with_sort_key = df.withColumn("_position", struct(*order_by))
    # Keep one sampled row in each of `max_boundaries` hash buckets to bound the broadcast size.
    boundaries = (
        with_sort_key.withColumn("_draw", xxhash64(*keys, *order_by))
        .filter(col("_draw") <= _MIN_HASH_VALUE + (2**64 - 1) // slice_rows)
        .groupBy(pmod("_draw", lit(max_boundaries)))
        .agg(F.min(struct("_draw", *keys, "_position")).alias("_cut"))
        .select("_cut.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    sliced = with_sort_key.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_slice", lit(0)
    )
    # Binary search for the number of boundaries at or before the row, unrolled so that it uses codegen.
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        next_index = expr(
            f"_slice + if(get(_cuts, _slice + {step - 1}) <= _position, {step}, 0)"
        )
        sliced = sliced.withColumn("_slice", next_index)
    return sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop(
        "_cuts", "_position"
    )
