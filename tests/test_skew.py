"""Check that no plan shuffles all rows of a hot key to one task, even with broadcast joins disabled.

Spark's size thresholds for file packing and adaptive query execution are scaled down to match the
test tables. Per-task shuffle read metrics come from the Spark event log.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from caretally import plans
from caretally.loading.common import create_scratch_store
from caretally.loading.csv_job import run_load
from caretally.schema import TABLES
from caretally.sources.csv_files import write_csv
from caretally.sources.tables import DataFolder
from caretally.workspace import create_scratch_folder
from tests.event_log import Stages, collect_task_metrics
from tests.skewed_tables import write_skewed_folder
from tests.support import get_sample_folder

LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
MAX_PARTITION_SHARE = 0.2
"""Maximum fraction of a stage's rows per task. An unhandled hot key would send a third to one task."""

MIN_ROWS_FOR_SKEW_CHECK = 2_000
"""Tasks that read at most this many rows are ignored. The smallest table's hot key has more rows than this."""


def csv_load(spark, data_dir: str) -> None:
    """Write the stored rows to CSV, with a third of the visits sharing one key, and run the load job on them."""
    data = DataFolder(spark, data_dir)
    csv_dir = create_scratch_folder(spark, "csv")
    skewed_key = when(pmod(F.hash("carelog_id"), lit(3)) == 0, "repeated").otherwise(
        col("carelog_id")
    )
    for table, df in zip(
        TABLES, (data.caregivers, data.visits.withColumn("carelog_id", skewed_key))
    ):
        write_csv(df, f"{csv_dir}/{table.name}.csv")
    assert (
        run_load(spark, csv_dir, create_scratch_store(spark).path)
        .receipts[0]
        .rows_inserted
    )


PLANS = plans.get_catalog() | {"csv_load": csv_load}


def run_sweep(spark, work_dir: Path, cases: list[dict]) -> dict[str, Stages]:
    (work_dir / "skewed").mkdir()
    data_dir = write_skewed_folder(work_dir / "skewed", get_sample_folder("sf0.1"))
    session = spark.newSession()
    for name, value in LARGE_CLUSTER_CONF.items():
        session.conf.set(name, value)
    return collect_task_metrics(
        spark,
        work_dir,
        {
            case["name"]: partial(PLANS[case["name"]], session, data_dir)
            for case in cases
        },
    )


@pytest.mark.parametrize("name", PLANS)
def test_hot_keys_do_not_skew_shuffle_partitions(sweep, name):
    shuffle_reads_by_stage = {
        stage: [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for stage, tasks in sweep[name].items()
    }
    assert shuffle_reads_by_stage
    assert not [
        f"{max(row_counts)} of {sum(row_counts)} rows in {stage}"
        for stage, row_counts in shuffle_reads_by_stage.items()
        if max(row_counts)
        > max(MIN_ROWS_FOR_SKEW_CHECK, MAX_PARTITION_SHARE * sum(row_counts))
    ]
