from __future__ import annotations

import multiprocessing
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caretally.session import get_session
from caretally.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_data_folder

SWEEP_TIMEOUT_SECONDS = 3_600
VERBOSE_EVENTS = [
    "SparkListenerTaskStart",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log: Path) -> SparkSession:
    return _create_session(event_log)


def _create_session(event_log: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of short jobs, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(VERBOSE_EVENTS),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # maxFailures=2 retries a failed task once, as would happen on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: "sweep" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def started_sweeps(request, tmp_path_factory) -> Iterator[dict]:
    """Start the slow sweeps over all query plans in a background process, using cores the other tests leave idle."""
    cases_by_module = defaultdict(list)
    for item in request.session.items:
        if "sweep" in item.fixturenames:
            cases_by_module[item.module].append(item.callspec.params)
    sweep_dir = tmp_path_factory.mktemp("sweeps")
    with multiprocessing.get_context("spawn").Pool(1, os.nice, (5,)) as pool:
        yield {
            module: pool.apply_async(
                _run_sweep_in_session, (module.run_sweep, sweep_dir, cases)
            )
            for module, cases in cases_by_module.items()
        }


@pytest.fixture(scope="module")
def sweep(request, started_sweeps):
    """Return the result of the module's `run_sweep`, called with a session, its event log folder and the selected cases."""
    return started_sweeps[request.module].get(SWEEP_TIMEOUT_SECONDS)


def _run_sweep_in_session(run_sweep: Callable, home: Path, cases: list[dict]) -> object:
    return run_sweep(_create_session(home), home, cases)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
