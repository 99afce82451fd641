from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from caretally.loading import layout
from caretally.loading.merging import DELETE_FLAG, merge, build_change_set
from caretally.operators.rows import create_small_df
from caretally.sources.store import TableNotFoundError, Store, WriteConflictError
from tests.support import rows_of

SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark, store):
    store.transact(lambda transaction: transaction.create("pairs", SCHEMA, ["key"]))
    return lambda *rows: create_small_df(spark, rows, SCHEMA)


def get_input_files(df: DataFrame) -> set[tuple]:
    return set(rows_of(df.select(input_file_name().alias("file"))))


def test_writes_are_invisible_until_commit_and_snapshots_are_immutable(
    spark, store, pairs
):
    initial_snapshot = store.snapshot()
    transaction = store.begin()
    transaction.append("pairs", pairs(("a", 1)))
    assert Store(spark, store.path).read("pairs").isEmpty()
    transaction.commit()
    assert rows_of(Store(spark, store.path).read("pairs")) == [("a", 1)]
    assert initial_snapshot.read("pairs").isEmpty()


def test_only_writes_to_same_table_conflict(store, pairs):
    first_txn = store.begin()
    second_txn = store.begin()
    other_table_txn = store.begin()
    first_txn.append("pairs", pairs(("a", 1)))
    second_txn.append("pairs", pairs(("a", 2)))
    other_table_txn.create("other", SCHEMA)
    first_txn.commit()
    other_table_txn.commit()
    with pytest.raises(WriteConflictError):
        second_txn.commit()
    assert rows_of(store.read("pairs")) == [("a", 1)]
    assert store.read("other").isEmpty()


def test_failed_transaction_deletes_only_its_own_files(store, pairs):
    def fail_after_writing(transaction):
        transaction.replace("pairs", pairs(("b", 2)))
        transaction.read("absent")

    committed_txn = store.begin()
    committed_txn.append("pairs", pairs(("a", 1)))
    first_snapshot = committed_txn.commit()
    committed_txn.abandon()
    with pytest.raises(TableNotFoundError, match="no table absent; it has: pairs"):
        store.transact(fail_after_writing)
    assert store.unused_folders() == []

    layout.compact_table(store, "pairs")
    assert store.unused_folders() == first_snapshot.tables["pairs"].folders
    assert (
        rows_of(first_snapshot.read("pairs"))
        == rows_of(store.read("pairs"))
        == [("a", 1)]
    )


def test_concurrent_commits_are_not_lost(spark, store):
    def commit_marks(writer_id: int) -> None:
        writer_store = Store(spark, store.path)
        for i in range(4):
            transaction = writer_store.begin()
            transaction.mark(f"{writer_id}/{i}", True)
            transaction.commit()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_marks, range(6)))
    assert (store.snapshot().version, len(store.snapshot().marks)) == (24, 24)


def test_repeated_merges_rewrite_only_affected_partitions(spark, store):
    store.transact(
        lambda transaction: transaction.create(
            "pairs", SCHEMA, ["key"], partition_by="left(key, 1)"
        )
    )
    expected = {}
    for batch in range(24):
        partition, before = (
            "abcde"[batch % 5],
            store.snapshot().tables["pairs"].partitions,
        )
        changes = [
            (f"{partition}{batch % 3}", batch, None),
            (f"{partition}{(batch + 1) % 3}", None, True),
        ]
        transaction = store.begin()
        merge(
            transaction,
            "pairs",
            create_small_df(spark, changes, f"{SCHEMA}, {DELETE_FLAG} boolean"),
        )
        after = transaction.commit().tables["pairs"].partitions
        assert [name for name in after if after[name] != before.get(name)] == [
            partition
        ]
        assert before.keys() <= after.keys() and len(after[partition]) == 1
        expected[changes[0][0]] = batch
        expected.pop(changes[1][0], None)
    assert rows_of(store.read("pairs")) == sorted(expected.items())
    assert (
        store.read("pairs")._jdf.queryExecution().optimizedPlan().nodeName()
        == "LogicalRelation"
    )


def test_merge_partitions_unpartitioned_data_and_moves_rows_between_partitions(
    store, pairs
):
    def partition_and_merge(transaction):
        transaction.divide("pairs", "value")
        merge(transaction, "pairs", pairs(("a", 2)))

    store.transact(
        lambda transaction: transaction.append(
            "pairs", pairs(("a", 1), ("b", 1), ("c", 3))
        )
    )
    store.transact(partition_and_merge)
    initial_partitions = store.snapshot().tables["pairs"].partitions
    store.transact(
        lambda transaction: merge(
            transaction, "pairs", build_change_set(pairs(("b", 1)), pairs(("b", 4)))
        )
    )
    assert rows_of(store.read("pairs")) == [("a", 2), ("b", 4), ("c", 3)]
    assert (
        sorted(initial_partitions),
        sorted(store.snapshot().tables["pairs"].partitions),
    ) == (["1", "2", "3"], ["2", "3", "4"])
    assert (
        initial_partitions["1"][0] in store.unused_folders()
        and len(store.unused_folders()) == 2
    )


def test_partitions_preserve_exact_values_and_are_replaced_independently(spark, store):
    keys = ["", "007", "7", "A", "a", "a/b=c", "é" * 255]
    transaction = store.begin()
    transaction.create("parts", SCHEMA, partition_by="key")
    transaction.append(
        "parts", create_small_df(spark, [(key, 1) for key in keys], SCHEMA)
    )
    original_files = get_input_files(transaction.commit().read("parts"))

    store.transact(
        lambda txn: txn.replace_partition(
            "parts", "", create_small_df(spark, [("", 9)], SCHEMA)
        )
    )
    store.transact(
        lambda txn: txn.replace_partition(
            "parts", "", create_small_df(spark, [("", 2)], SCHEMA)
        )
    )
    assert rows_of(store.snapshot().read_partition("parts", "")) == [("", 2)]
    store.transact(
        lambda txn: txn.replace_partition(
            "parts", "7", create_small_df(spark, [], SCHEMA)
        )
    )
    assert dict(rows_of(store.read("parts"))) == {
        key: 1 for key in keys if key != "7"
    } | {"": 2}
    assert len(original_files & get_input_files(store.read("parts"))) == len(keys) - 2
    partition_df = store.snapshot().read_partition("parts", "007")
    assert (rows_of(partition_df), len(partition_df.inputFiles())) == ([("007", 1)], 1)
    with pytest.raises(ValueError, match="do not belong"):
        store.begin().replace_partition(
            "parts", "a", create_small_df(spark, [("A", 3)], SCHEMA)
        )
