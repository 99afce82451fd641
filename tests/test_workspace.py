"""Test scratch storage and job recovery from task failures."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caretally import plans
from caretally.loading import strict
from caretally.loading.common import create_tables
from caretally.quality.stored import overlapping_visits
from caretally.sources.files import Location
from caretally.sources.tables import DataFolder
from caretally.workspace import (
    map_concurrently,
    keeps_only_result,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support import diff_results, run_sql


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_cluster_session({}))


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    def write_scratch_file(num_rows: int) -> Location:
        return Location(
            spark, materialize(spark.range(num_rows), "numbers").inputFiles()[0]
        )

    existing_file = write_scratch_file(1)
    with scratch_scope():
        scoped_files = [
            write_scratch_file(2),
            *map_concurrently(spark, write_scratch_file, [3, 4]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file(5).exists()


def test_keeps_only_result_deletes_intermediate_files(spark):
    @keeps_only_result
    def double_ids() -> DataFrame:
        numbers_df = materialize(spark.range(3), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.selectExpr("2 * id AS id")

    intermediate_files = []
    result_df = double_ids()
    assert not any(Location(spark, path).exists() for path in intermediate_files)
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but make each task fail on its first attempt after emitting its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(emit_then_fail, df.schema)


@pytest.fixture
def data(spark, store, odd_folder) -> DataFolder:
    folder = DataFolder(spark, odd_folder)
    create_tables(store, folder)
    return folder


def assert_matches_sql(result_df: DataFrame, plan_name: str, data: DataFolder) -> None:
    assert (
        diff_results(result_df.toArrow(), run_sql(plans.sql(plan_name), data.path))
        is None
    )


def test_strict_load_recovers_from_task_failures(store, data):
    strict.load_exports(
        store,
        {
            table: fail_first_task_attempt(raw_df)
            for table, raw_df in data.exports.items()
        },
    )
    assert_matches_sql(store.read("carelogs"), "load_carelogs", data)


def test_overlapping_visits_recovers_from_task_failures(data):
    assert_matches_sql(
        overlapping_visits(fail_first_task_attempt(data.visits)),
        "overlapping_visits",
        data,
    )
