"""Small helpers for building, filtering, labelling and sorting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Catalyst pushes a regular filter below its input projection, and then re-evaluates those columns
    for every reference. A generator that yields zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, in the order given."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def explode_matching_labels(
    rows: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in `label_col`."""
    labels = array(*[when(condition, label) for label, condition in conditions.items()])
    return rows.withColumn(label_col, explode(labels)).where(col(label_col).isNotNull())


def sort_computed(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows that are expensive to compute, such as the small output of a large join.

    A global sort reads its input twice, first to sample the range partition boundaries. Adding a shuffle
    beforehand means that only the shuffle output is read again.
    """
    return rows.hint("rebalance").orderBy(*order)
