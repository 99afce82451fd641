"""Exact percentiles of whole numbers, without sorting them all or holding a group's values in one task.

A first pass counts the values in logarithmic buckets, which shows the bucket that each wanted rank
falls in. After that only the values of those few buckets matter.

Percentile P lies at zero-based position P/100 * (count - 1). Its floor and ceiling are the values on
either side of that position, and allow exact tests: one of the values is below the percentile if it
is below the ceiling, and above the percentile if it is above the floor.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, log1p, signum, when

from caretally.functions.exact import exact_sum, trunc_div
from caretally.operators.running import with_preceding_totals
from caretally.workspace import materialize

BUCKETS_PER_LOG_UNIT = 64
"""Buckets are 1.6% wide, so all 64-bit values fall into fewer than 6,000 of them."""

REFINEMENT_BUCKETS = 2_048
"""How many parts a bucket is cut into when it is looked at more closely."""


class Distribution(NamedTuple):
    """The size and sum of a column, and the floor and ceiling of each wanted percent if it is not empty."""

    count: int
    total: int
    floors: dict[int, int]
    ceilings: dict[int, int]


class _RankRange(NamedTuple):
    """The values from `low` to `high`, among which the wanted one has the zero-based `rank`."""

    low: int
    high: int
    rank: int


def compute_distribution(
    rows: DataFrame, value: str, percents: Sequence[int]
) -> Distribution:
    """Find the percentiles of a whole column, which must hold no nulls, by narrowing histograms.

    Every pass is a scan and a count of a bounded number of buckets; no value is shuffled. Each makes
    the ranges 2,048 times narrower, so visit lengths take two or three passes and nothing over seven.
    """
    buckets = _collect_histogram(
        rows.withColumn("bucket", _log_bucket(value)),
        ["bucket"],
        value,
        exact_sum(value).alias("total"),
    )
    count = sum(bucket.size for bucket in buckets)
    total = sum(int(bucket.total) for bucket in buckets)
    if not count:
        return Distribution(0, 0, {}, {})
    floors = {percent: percent * (count - 1) // 100 for percent in percents}
    ceilings = {percent: (percent * (count - 1) + 99) // 100 for percent in percents}
    ranges = {
        rank: _locate_rank(rank, buckets)
        for rank in (*floors.values(), *ceilings.values())
    }
    while wide := sorted(
        {(low, high) for low, high, _ in ranges.values() if low < high}
    ):
        parts = _refine_histogram(rows, value, wide)
        for rank, (low, high, rank_within) in ranges.items():
            if low < high:
                ranges[rank] = _locate_rank(
                    rank_within, (part for part in parts if low <= part.low <= high)
                )
    return Distribution(
        count,
        total,
        {percent: ranges[rank].low for percent, rank in floors.items()},
        {percent: ranges[rank].low for percent, rank in ceilings.items()},
    )


def percentiles_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per group, with its `count` and, for each percent P, `pP` (interpolated), `pP_floor` and `pP_ceiling`.

    Neither `value` nor `keys` may be null. `totals` names further aggregates that add up over parts of
    a group, such as counts and sums; they cost no pass of their own.
    """
    totals = {"count": F.count("*"), **(totals or {})}
    ranks = {}
    for percent in percents:
        ranks[f"p{percent}_floor"] = expr(f"{percent} * (count - 1) DIV 100")
        ranks[f"p{percent}_ceiling"] = expr(f"({percent} * (count - 1) + 99) DIV 100")

    bucketed = rows.withColumn("_bucket", _log_bucket(value))
    group = Window.partitionBy(*keys)
    reached = F.sum("count").over(group.orderBy("_bucket"))
    wanted = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*[total.alias(name) for name, total in totals.items()])
        .select(
            *keys,
            "_bucket",
            (reached - col("count")).alias("_first_rank"),
            (reached - 1).alias("_last_rank"),
            *[F.sum(name).over(group).alias(name) for name in totals],
        )
        .filter(
            greatest(
                *[
                    rank.between(col("_first_rank"), col("_last_rank"))
                    for rank in ranks.values()
                ]
            )
        )
    )
    # Going by a bucket's first rank instead of its number frees the join to have a hot bucket split.
    distinct = (
        bucketed.select(*keys, "_bucket", value)
        .join(materialize(wanted, "percentile-buckets"), [*keys, "_bucket"])
        .groupBy(*keys, "_first_rank", *totals, value)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_preceding_totals(
        materialize(distinct, "percentile-values"),
        [*keys, "_first_rank"],
        [value],
        ["copies"],
    )
    next_rank = col("_first_rank") + col("copies_before") + col("copies")
    found = ranked.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in totals],
        *[
            F.min(when(next_rank > rank, col(value))).alias(name)
            for name, rank in ranks.items()
        ],
    )
    return found.withColumns(
        {f"p{percent}": _interpolate_percentile(percent) for percent in percents}
    )


def _log_bucket(value: str) -> Column:
    return (signum(value) * F.floor(log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)).cast(
        "int"
    )


def _collect_histogram(
    rows: DataFrame, bucket: Sequence[str], value: str, *aggregates: Column
) -> list[Row]:
    """The `low`, `high` and `size` of each of a bounded number of buckets, in ascending order."""
    extent = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("size"),
    ]
    return sorted(
        rows.groupBy(*bucket).agg(*extent, *aggregates).drop(*bucket).collect()
    )


def _refine_histogram(
    rows: DataFrame, value: str, ranges: Sequence[tuple[int, int]]
) -> list[Row]:
    """A histogram of the values in the given ranges, which do not overlap, with `PARTS` buckets for each."""
    inside = {(low, high): col(value).between(low, high) for low, high in ranges}
    origin = coalesce(*[when(test, low) for (low, _), test in inside.items()])
    width = coalesce(
        *[
            when(test, (high - low) // REFINEMENT_BUCKETS + 1)
            for (low, high), test in inside.items()
        ]
    )
    parts = rows.select(
        value,
        origin.alias("origin"),
        trunc_div(col(value) - origin, width).alias("part"),
    )
    return _collect_histogram(
        parts.filter(col("origin").isNotNull()), ["origin", "part"], value
    )


def _locate_rank(rank: int, buckets: Iterable[Row]) -> _RankRange:
    for bucket in buckets:
        if rank < bucket.size:
            return _RankRange(bucket.low, bucket.high, rank)
        rank -= bucket.size
    raise RuntimeError("The rows changed between two passes over them.")


def _interpolate_percentile(percent: int) -> Column:
    floor = col(f"p{percent}_floor")
    ceiling = col(f"p{percent}_ceiling")
    hundredths = (col("count") - 1) * percent % 100
    return floor + (ceiling - floor).cast("double") * hundredths / 100
