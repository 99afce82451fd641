"""Deduplicate rows by key, and match a batch's keys against a much larger table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # With partial aggregation, each task shuffles one row per key regardless of the number of duplicates.
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def filter_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch.

    Joining a batch to this result instead of the full table avoids shuffling the table: as long as
    the batch's keys fit under the broadcast threshold, the table is only scanned.
    """
    return stored.join(batch.select(*keys), list(keys), "left_semi")


def filter_new_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in `stored`. The batch is read twice, so it should be cheap to compute."""
    existing_keys = filter_to_batch_keys(stored.select(key), batch, [key])
    return batch.join(existing_keys, key, "left_anti").select(*batch.columns)


def with_match_flag(
    df: DataFrame, stored: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether each row's key is in `stored`. The key must be unique on both sides."""
    matches = filter_to_batch_keys(stored.select(key), df, [key]).withColumn(
        flag_col, lit(True)
    )
    return df.join(matches, key, "left").withColumn(flag_col, col(flag_col).isNotNull())
