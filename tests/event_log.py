"""Collect task read and write metrics from Spark's event log, including those of eagerly executed jobs."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caretally.workspace import scratch_scope

Stages = dict[str, list[dict]]

_JOB_PROPERTY = "caretally.test.job"


def collect_task_metrics(
    spark: SparkSession, event_log: Path, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, Stages]:
    """Run the jobs concurrently and return their task metrics, grouped by job and stage."""

    @scratch_scope()
    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty(_JOB_PROPERTY, name)
        if isinstance(result := jobs[name](), DataFrame):
            result.write.format("noop").mode("append").save()

    stages_by_id = {}
    metrics_by_job = defaultdict(lambda: defaultdict(list))
    with next(event_log.glob("local-*")).open("rb") as log_file:
        log_file.seek(0, 2)
        with ThreadPoolExecutor(6) as pool:
            list(pool.map(run_job, jobs))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        for event in map(
            json.loads,
            (
                line
                for line in log_file
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ),
        ):
            if event["Event"] == "SparkListenerStageSubmitted":
                stages_by_id[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    _JOB_PROPERTY
                ), _describe_stage(event["Stage Info"])
            elif "Task Metrics" in event and event["Stage ID"] in stages_by_id:
                job, stage = stages_by_id[event["Stage ID"]]
                metrics_by_job[job][stage].append(event["Task Metrics"])
    return {name: dict(metrics_by_job[name]) for name in jobs}


def total(stages: Stages, group: str, metric: str) -> int:
    return sum(task[group][metric] for tasks in stages.values() for task in tasks)


def _describe_stage(stage_info: dict) -> str:
    operators = [
        json.loads(rdd_info["Scope"])["name"]
        for rdd_info in stage_info["RDD Info"]
        if "Scope" in rdd_info
    ]
    return f"stage {stage_info['Stage ID']} ({', '.join(sorted(set(operators)))})"
