"""Streaming sinks that apply each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caretally.loading.merging import DELETE_FLAG, merge
from caretally.sources.store import Store, Transaction
from caretally.workspace import scratch_scope


def create_idempotent_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `process_batch`. The caller sets a trigger and starts it.

    The batch ID is committed atomically with the writes, so a batch replayed after a restart is not
    applied twice. Spark's checkpoint is also kept in the store, under `name`, so the two stay in sync.
    """
    marker_key = f"stream/{name}"

    @scratch_scope()
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_if_new(transaction: Transaction) -> None:
            if batch_id > transaction.base.marks.get(marker_key, -1):
                process_batch(transaction, batch_df)
                transaction.mark(marker_key, batch_id)
            else:
                # Stateful operators only commit their state if the batch is executed.
                batch_df.write.format("noop").mode("append").save()

        store.transact(apply_if_new)

    checkpoint_path = f"{store.path}/_streams/{name}"
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
    )


def create_upsert_writer(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    key: Sequence[str],
    partition_by: str,
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate into table `name`, writing only the changed partitions."""
    schema = aggregated_df.drop(DELETE_FLAG).schema.toNullable().toDDL()
    store.transact(
        lambda transaction: transaction.create(name, schema, key, partition_by)
    )
    return create_idempotent_writer(
        aggregated_df,
        store,
        name,
        lambda transaction, changes_df: merge(transaction, name, changes_df),
    )
