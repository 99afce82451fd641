"""Evaluate models on held-out visits against naive baselines."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from caretally import plans
from caretally.functions.visits import CLOCK_IN, CLOCK_OUT, starts_before
from caretally.models import (
    agency_hours,
    missed_visits,
    overrun,
    segments,
    suspicion,
    visit_length,
)
from caretally.plans import models
from caretally.plans.models import CUTOFF
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.sources.tables import DataFolder
from tests.support import (
    MONDAY,
    caregiver,
    create_df,
    rows_of,
    run_sql,
    get_sample_folder,
    make_visit,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request):
    return get_sample_folder(request.param)


@pytest.fixture(scope="module")
def visits(folder) -> pd.DataFrame:
    return (
        run_sql(plans.sql("timed_visits"), folder)
        .to_pandas()
        .assign(is_past=lambda df: df.visit_day < CUTOFF)
    )


def test_miss_probabilities_beat_base_rate(spark, folder, visits):
    predictions = models.predict_missed_visits(spark, folder).toPandas()
    assert sorted(predictions.carelog_id) == sorted(visits.carelog_id[~visits.is_past])
    assert predictions.miss_probability.between(0, 1).all()
    base_rate = visits.clock_in[visits.is_past].isna().mean()
    assert ((predictions.miss_probability - predictions.missed) ** 2).mean() < 0.98 * (
        (base_rate - predictions.missed) ** 2
    ).mean()


def test_duration_estimates_beat_schedule_baseline(spark, folder, visits):
    estimates = models.estimate_missing_durations(spark, folder).toPandas()
    expected_visits = visits[
        visits.clock_in.notna() & ~(visits.is_past & (visits.micros > 0))
    ]
    assert sorted(estimates.carelog_id) == sorted(expected_visits.carelog_id)
    assert (estimates.estimated_minutes >= 0).all()
    labeled = estimates.dropna().merge(visits, on="carelog_id")
    predictions = labeled.estimated_minutes, labeled.scheduled / 6e7
    errors = [
        (prediction - labeled.actual_minutes).abs().median()
        for prediction in predictions
    ]
    assert errors[0] < 0.9 * errors[1]


def test_forecasts_beat_agency_mean_baseline(spark, folder, visits):
    forecasts = models.forecast_agency_hours(spark, folder).toPandas()
    hours = (visits.micros.clip(lower=0) / 3.6e9).fillna(0)
    weekly_hours = hours.groupby([visits.agency_id, visits.week_start]).sum()
    assert len(forecasts) == 4 * visits.agency_id[visits.is_past].nunique()
    assert np.allclose(
        forecasts.actual_hours,
        [
            weekly_hours.get(key, 0)
            for key in zip(forecasts.agency_id, forecasts.week_start)
        ],
    )
    agency_means = hours[visits.is_past].groupby(visits.agency_id).sum() / (
        (CUTOFF - visits.week_start.min()).days / 7
    )
    error = (forecasts.forecast_hours - forecasts.actual_hours).abs().sum()
    assert error < 0.25 * forecasts.actual_hours.sum()
    assert (
        error
        < (forecasts.agency_id.map(agency_means) - forecasts.actual_hours).abs().sum()
    )


def test_predictions_have_no_target_leakage(spark, odd_folder):
    data = DataFolder(spark, odd_folder)

    def mask_future_outcomes(*columns):
        masked_columns = [
            "status",
            "split",
            "documentation",
            "clock_out_method",
            *columns,
        ]
        return data.visits.withColumns(
            {name: when(starts_before(CUTOFF), col(name)) for name in masked_columns}
        )

    def predict_misses(visits_df):
        return rows_of(
            missed_visits.predict_missed_visits(
                visits_df, data.caregivers, CUTOFF
            ).drop("missed")
        )

    def estimate_durations(visits_df):
        return rows_of(
            visit_length.estimate_missing_durations(visits_df, CUTOFF).drop(
                "actual_minutes"
            )
        )

    def forecast_hours(visits_df):
        return rows_of(
            agency_hours.forecast_agency_hours(visits_df, CUTOFF).drop("actual_hours")
        )

    assert predict_misses(data.visits) == predict_misses(
        mask_future_outcomes(CLOCK_IN, CLOCK_OUT).repartition(3)
    )
    assert estimate_durations(data.visits) == estimate_durations(
        mask_future_outcomes(CLOCK_OUT).repartition(3)
    )
    assert forecast_hours(data.visits) == forecast_hours(
        mask_future_outcomes(CLOCK_IN, CLOCK_OUT).repartition(3)
    )


def test_scores_visits_without_training_data(spark):
    visits_df = create_df(
        spark, CARELOGS.schema, [make_visit("v", "new", MONDAY.replace(year=2026))]
    )
    assert rows_of(
        missed_visits.predict_missed_visits(
            visits_df, create_df(spark, CAREGIVERS.schema, []), CUTOFF
        )
    ) == [("v", "new", 0.0, False)]
    assert rows_of(visit_length.estimate_missing_durations(visits_df, CUTOFF)) == [
        ("v", "new", 60.0, 60.0)
    ]


def test_segments_are_compact_and_converged(spark, folder, visits):
    result = (
        models.caregiver_segments(spark, folder)
        .toPandas()
        .set_index("caregiver_id")
        .sort_index()
    )
    visit_features = {
        "missed_share": visits.clock_in.isna(),
        "late_share": visits.delay > 1.8e9,
        "documented_share": visits.documentation.fillna("").str.strip(" ") != "",
        "mean_hours": visits.micros.where(visits.micros > 0) / 3.6e9,
    }
    features = (
        pd.DataFrame(visit_features).groupby(visits.caregiver_id).mean().fillna(0)
    )
    assert np.allclose(result[list(visit_features)], features)
    assert set(result.segment) == set(range(5))
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean().to_numpy()
    distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        < 0.6 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("hours", [[1], [1, 1], [1, 1, None]])
def test_handles_fewer_distinct_points_than_segments(spark, hours):
    rows = [
        make_visit(f"v{i}", f"c{i}", hours=duration) for i, duration in enumerate(hours)
    ]
    visits_df = create_df(spark, CARELOGS.schema, rows)
    assert {
        row.segment for row in segments.segment_caregivers(visits_df).collect()
    } == set(range(len(set(hours))))


def test_overrun_coefficients_match_least_squares_fit(spark, folder, visits):
    overrun_minutes = (visits.micros - visits.scheduled) / 6e7
    training_visits = visits[
        (visits.micros > 0) & (visits.scheduled > 0) & (overrun_minutes.abs() <= 120)
    ]
    start = training_visits.start_datetime.dt
    flags = [
        start.weekday >= 5,
        ~start.hour.between(6, 22),
        training_visits.split.eq(True),
    ]
    terms = [np.ones(len(training_visits)), training_visits.scheduled / 3.6e9, *flags]
    expected = np.linalg.lstsq(
        np.column_stack(terms).astype(float), overrun_minutes[training_visits.index]
    )[0]
    result = models.overrun_drivers(spark, folder).toPandas()
    assert tuple(result.term) == overrun.REGRESSION_TERMS and set(
        result.visits_used
    ) == {len(training_visits)}
    assert np.allclose(result.coefficient, expected, rtol=1e-9)


def test_overrun_coefficients_are_null_for_collinear_terms(spark):
    rows = [
        make_visit(f"v{i}", "c", MONDAY + timedelta(hours=5 * i), 1.5, split=i % 2 == 0)
        for i in range(60)
    ]
    result_df = overrun.fit_overrun_regression(create_df(spark, CARELOGS.schema, rows))
    assert rows_of(result_df, "coefficient", "visits_used") == [(None, 60)] * 5


def test_injected_anomalies_rank_above_normal_visits(spark):
    rng, rows = Random(7), []
    for i in range(300):
        start = MONDAY + timedelta(days=i // 6)
        row = make_visit(
            f"v{i}",
            f"c{i % 6}",
            start,
            clock_in_method=1,
            clock_out_method=1,
            documentation=f"Note {i}",
        )
        for column in (CLOCK_IN, CLOCK_OUT):
            row[column] += timedelta(seconds=rng.randrange(1, 600))
        rows.append(row)
    rows[10] |= {
        CLOCK_OUT: rows[10][CLOCK_OUT] + timedelta(hours=5),
        "clock_out_method": 9,
        "documentation": None,
    }
    rows[20] |= {
        CLOCK_IN: rows[20]["start_datetime"],
        CLOCK_OUT: rows[20]["end_datetime"],
    }
    copied_schedule_rows = [
        make_visit(f"w{i}", "paper", MONDAY + timedelta(days=i), agency_id="b")
        for i in range(30)
    ]
    caregivers = [
        *[caregiver(f"c{i}") for i in range(6)],
        caregiver("paper", agency_id="b"),
    ]

    ranked = suspicion.score_suspicious_visits(
        create_df(spark, CARELOGS.schema, rows + copied_schedule_rows),
        create_df(spark, CAREGIVERS.schema, caregivers),
    ).collect()
    assert len(ranked) == 330
    assert [(row.carelog_id, row.reasons) for row in ranked[:2]] == [
        ("v10", "unusual_length,missing_note,rare_clock_method"),
        ("v20", "copied_schedule"),
    ]
    assert not any(row.reasons for row in ranked[2:])
