"""Test sketch-based estimates and samples against exact results from pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from caretally import plans
from caretally.plans import reports
from caretally.reports import estimates
from tests.support import rows_of, run_sql, get_sample_folder


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_sample_folder("sf0.1")


@pytest.fixture(scope="module")
def visits(folder) -> pd.DataFrame:
    return (
        run_sql(plans.sql("timed_visits"), folder)
        .to_pandas()
        .assign(minutes=lambda pdf: pdf.micros / 6e7)
    )


def assert_near_rank(
    estimate: float, values: pd.Series, quantile: float, tolerance: float
) -> None:
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


def test_approx_percentiles_are_within_rank_tolerance(spark, folder, visits):
    valid = visits[visits.minutes > 0]
    actual = reports.approx_duration_percentiles(spark, folder).collect()
    assert len(actual) == valid.agency_id.nunique() + 1
    for row in actual:
        minutes = (
            valid.minutes
            if row.level == "all"
            else valid.minutes[valid.agency_id == row.agency_id]
        )
        assert row.valid_visits == len(minutes)
        for percentile in (10, 50, 90):
            assert_near_rank(
                row[f"p{percentile}_minutes"], minutes, percentile / 100, 0.005
            )


def test_approx_outliers_match_visits_outside_cutoffs(spark, folder, visits):
    valid = visits[visits.minutes > 0]
    outliers = reports.approx_duration_outliers(spark, folder).toPandas()
    (low,), (high,) = outliers.low_cutoff.unique(), outliers.high_cutoff.unique()
    assert_near_rank(low, valid.minutes, 0.1, 0.001)
    assert_near_rank(high, valid.minutes, 0.9, 0.001)
    assert sorted(outliers.carelog_id) == sorted(
        valid.carelog_id[(valid.minutes < low) | (valid.minutes > high)]
    )
    assert (
        (outliers.duration_category == "Significantly Shorter")
        == (outliers.duration_minutes < low)
    ).all()


def test_distinct_caregiver_counts_from_daily_sketches_are_within_tolerance(
    spark, folder, visits
):
    actual = {
        tuple(row[:3]): row[3:]
        for row in reports.approx_working_caregivers(spark, folder).collect()
    }
    clocked_in = visits[visits.clock_in.notna()].assign(always="")
    for grain, column in {
        "week": "week_start",
        "month": "visit_month",
        "all": "always",
    }.items():
        for (franchisor_id, period), caregiver_ids in clocked_in.groupby(
            ["franchisor_id", column]
        ).caregiver_id:
            visit_count, caregiver_count = actual.pop(
                (franchisor_id, grain, period or None)
            )
            assert visit_count == len(caregiver_ids)
            assert (
                abs(caregiver_count - caregiver_ids.nunique())
                <= 0.02 * caregiver_ids.nunique()
            )
    assert not actual


def test_finds_frequent_notes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    note = (
        when(row_id % 500 == 0, " at the limit")
        .when(row_id % 501 == 1, "just under")
        .when(row_id % 3 == 0, "hot")
    )
    notes_df = spark.range(300_000, numPartitions=3).select(
        note.otherwise(row_id.cast("string")).alias("documentation")
    )
    hot_count = sum(1 for i in range(0, 300_000, 3) if i % 500 and i % 501 != 1)
    assert rows_of(estimates.stock_notes(notes_df)) == [
        ("at the limit", 600),
        ("hot", hot_count),
    ]


def test_audit_sample_is_stratified_by_agency_without_time_bias(spark, folder, visits):
    completed = visits[visits.micros.notna()]
    sample = reports.audit_sample(spark, folder).toPandas()
    agency_counts = completed.agency_id.value_counts()
    assert (
        sample.carelog_id.is_unique
        and sample.carelog_id.isin(completed.carelog_id).all()
    )
    assert (
        sample.agency_id.value_counts().to_dict()
        == np.ceil(agency_counts / 50).to_dict()
    )
    assert (sample.agency_visits == sample.agency_id.map(agency_counts)).all()
    monthly_shares = [
        pdf.start_datetime.dt.month.value_counts(normalize=True)
        for pdf in (sample, completed)
    ]
    assert monthly_shares[0].sub(
        monthly_shares[1], fill_value=0
    ).abs().max() < 1.5 / np.sqrt(len(sample))
