"""Shared scratch space, and running independent Spark jobs side by side.

Intermediate results go to the folder named by `spark.checkpoint.dir`, so they outlive any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from caretally.sources.files import Location

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a single-machine session may do without one."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder in the shared space. It lasts until the `scratch_scope` or the application ends."""
    folder = Location(spark, get_shared_folder(spark)).new_folder(
        f"caretally-{purpose}-"
    )
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Free the scratch folders that a block makes as soon as it ends, so a long-lived job does not pile them up.

    No DataFrame that reads them may be used afterwards. This also works as a decorator.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Compute `rows` once, into the shared space, and read them back.

    This cuts the lineage and gives the planner the true size, so a later join broadcasts these
    rows only if they are small and can have its skewed partitions split if they are not. A filter on
    column `partition_by`, a number or a date, opens only the files that it needs.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, purpose: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like `materialize`, with an aggregate of the rows that is worked out while they are written."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, aggregate.alias("value")), purpose),
        observation.get["value"],
    )


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Keep rows on the executors until the `scratch_scope` ends. This suits rows that are cheap to make again."""
    if scope := _scope.get():
        scope.callback(rows.unpersist)
    return rows.persist()


def keeps_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job so that its result is materialized and all its other scratch folders are freed at once."""

    @wraps(job)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller = copy_context()
        with scratch_scope():
            return caller.run(
                materialize, job(*args, **kwargs), job.__name__.strip("_")
            )

    return run


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit `job` for each item at the same time, and return the results in the items' order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in running]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Submit different jobs at the same time, and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
