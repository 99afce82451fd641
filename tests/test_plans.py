"""Compare each plan with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caretally import plans
from caretally.reports.publishing import STANDARD_REPORTS
from caretally.workspace import scratch_scope
from tests.odd_tables import generate_edge_case_tables
from tests.support import diff_results, run_sql, get_sample_folder, write_data_folder

PLANS = plans.get_catalog()
DATASETS = ("sample", "odd", "empty")
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def run_sweep(
    spark: SparkSession, base_dir: Path, cases: list[dict]
) -> dict[tuple[str, str], dict]:
    folders = {
        "sample": get_sample_folder("sf0.01"),
        "odd": write_data_folder(base_dir / "odd", **generate_edge_case_tables(seed=1)),
        "empty": write_data_folder(base_dir / "empty"),
    }

    @scratch_scope()
    def run_case(name: str, dataset: str) -> dict:
        result_df = PLANS[name](spark, folders[dataset])
        actual = result_df.toArrow()
        physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
        result = {"rows": actual.num_rows, "physical_plan": physical_plan}
        if plans.has_sql(name):
            expected = run_sql(plans.sql(name), folders[dataset])
            result["differences"] = diff_results(
                actual, expected, ordered=name in STANDARD_REPORTS
            )
        return result

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (case["name"], case["dataset"]): pool.submit(run_case, **case)
            for case in cases
        }
    return {
        case: (
            {"error": "".join(traceback.format_exception(future.exception()))}
            if future.exception()
            else future.result()
        )
        for case, future in futures.items()
    }


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql_without_cross_joins_or_python_udfs(
    sweep, name, dataset
):
    result = sweep[name, dataset]
    assert "error" not in result, result["error"]
    assert not [
        operator
        for operator in UNWANTED_OPERATORS
        if operator in result["physical_plan"]
    ]
    if dataset != "empty":
        assert result["rows"] > 0
    if plans.has_sql(name):
        assert result["differences"] is None
