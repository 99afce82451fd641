"""Stream files from an inbox directory, and replay stored tables through inboxes for backfills."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caretally.operators.rows import union_all
from caretally.workspace import create_scratch_folder, scratch_scope, run_concurrently


def read_inbox_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream new Parquet files from a directory and its subdirectories.

    Deliver an export by renaming its completed directory into place, so that it arrives in a single micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@scratch_scope()
def replay(
    tables: Sequence[DataFrame],
    delivery: Column,
    job: Callable[..., DataStreamWriter],
    runs: int = 2,
) -> None:
    """Backfill a streaming job by replaying every row of the stored tables, unchanged, through inbox directories.

    `delivery` is a low-cardinality, non-null batch key. Rows with the same key arrive together, in key
    order. The keys are divided among `runs` runs, each of which restarts the job from its checkpoint.
    `job` takes one streaming DataFrame per table.
    """
    spark = tables[0].sparkSession
    inboxes = [(df, create_scratch_folder(spark, "inbox")) for df in tables]
    batch_keys = sorted(
        value
        for (value,) in union_all(df.select(delivery) for df in tables)
        .distinct()
        .collect()
    )
    for run in range(runs):
        is_in_run = delivery.isin(
            batch_keys[
                run * len(batch_keys) // runs : (run + 1) * len(batch_keys) // runs
            ]
        )
        run_concurrently(
            spark,
            *[
                partial(df.filter(is_in_run).write.parquet, f"{path}/{run}")
                for df, path in inboxes
            ],
        )
        run_until_caught_up(
            job(*[read_inbox_stream(spark, path, df.schema) for df, path in inboxes])
        )
