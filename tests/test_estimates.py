"""Test that estimates are within their documented error bounds of exact, brute-force results."""

import numpy as np
import pandas as pd
import pytest

from fleetmeter.estimates.sketches import (
    TRACKED_ROUTES,
    TRIP_MEASURES,
    TRIP_QUANTILES,
    approx_busiest_routes,
)
from fleetmeter.jobs import JOBS, discover_jobs
from fleetmeter.models.overworkers import HOURS_PERCENTILE
from fleetmeter.sources.schemas import DROPOFF_TRACT, PICKUP_TRACT, START
from tests.compare import load_expected_frame, submit_cases


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = submit_cases(
        lambda job: JOBS[job](spark, data_dir).toArrow().to_pandas(),
        discover_jobs("estimates"),
    )
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def trips(data_dir):
    return load_expected_frame(data_dir, "stage_trips").assign(
        day=lambda df: df[START].dt.normalize()
    )


def test_approx_active_taxis_within_five_percent(result, trips):
    actual = result("approx_active_taxis")
    assert sorted(pd.to_datetime(actual.trip_date)) == list(
        pd.date_range(trips.day.min(), trips.day.max())
    )
    active = trips[["day", "taxi_id"]].drop_duplicates().astype({"taxi_id": "category"})
    for column, lookback in (
        ("taxis_7d", {"days": 6}),
        ("taxis_28d", {"days": 27}),
        ("taxis_3m", {"months": 3}),
    ):
        for day, estimate in zip(pd.to_datetime(actual.trip_date), actual[column]):
            exact = active.taxi_id[
                active.day.between(day - pd.DateOffset(**lookback), day)
            ].nunique()
            assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quantile_rank_error_within_half_percent(result, trips):
    actual = result("approx_trip_quantiles").set_index(["month", "measure"])
    monthly_trips = trips.assign(
        month=trips.day.dt.to_period("M").dt.start_time.dt.date
    )
    groups = (
        monthly_trips.melt("month", list(TRIP_MEASURES), "measure")
        .dropna()
        .groupby(["month", "measure"])
        .value
    )
    assert len(actual) == len(groups)
    for key, group in groups:
        row = actual.loc[key]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(group),
            group.min(),
            group.max(),
        )
        for name, quantile in TRIP_QUANTILES.items():
            assert (
                (group < row[name]).mean() - 0.005
                <= quantile
                <= (group <= row[name]).mean() + 0.005
            )


def test_approx_hours_percentile_is_within_tolerance_and_monotonic(result, data_dir):
    actual = result("approx_overworker_scores").set_index("taxi_id").sort_index()
    exact = (
        load_expected_frame(data_dir, "top_overworkers")
        .set_index("taxi_id")
        .sort_index()
    )
    assert list(actual.index) == list(exact.index)
    assert np.allclose(
        actual.hours_percentile, exact[HOURS_PERCENTILE], rtol=0, atol=0.01
    )
    assert np.allclose(
        actual.overworker_score, exact.overworker_score, rtol=0, atol=0.005
    )
    assert actual.sort_values(
        "total_working_hours"
    ).hours_percentile.is_monotonic_increasing


def test_approx_busiest_routes_includes_frequent_and_excludes_rare_routes(
    result, trips
):
    actual = result("approx_busiest_routes").set_index([PICKUP_TRACT, DROPOFF_TRACT])
    exact = trips[[PICKUP_TRACT, DROPOFF_TRACT]].dropna().astype(int).value_counts()
    total = exact.sum()
    assert (
        set(exact[exact >= 0.001 * total].index)
        <= set(actual.index)
        <= set(exact[exact >= 0.0005 * total].index)
    )
    assert (actual.total_trips == total).all()
    assert (abs(actual.estimated_trips - exact[actual.index]) <= 0.0005 * total).all()


def test_approx_busiest_routes_handles_cardinality_above_sketch_capacity(spark):
    total = 20 * TRACKED_ROUTES
    # Routes -1 to -5 each account for 0.1% of trips and route -6 for 0.04%; all others have one trip.
    route_expr = "CASE WHEN id % 1000 < 5 THEN -1 - id % 1000 WHEN id % 2500 = 7 THEN -6 ELSE id END"
    trips_df = spark.range(total, numPartitions=3).selectExpr(
        f"{route_expr} AS {PICKUP_TRACT}", f"1L AS {DROPOFF_TRACT}"
    )
    actual = {
        row[PICKUP_TRACT]: row.estimated_trips
        for row in approx_busiest_routes(trips_df).collect()
    }
    assert actual == pytest.approx(
        dict.fromkeys(range(-5, 0), total / 1000), abs=0.0005 * total
    )


def test_bootstrap_standard_error_matches_delta_method(result, data_dir):
    actual = result("holiday_impact_uncertainty").set_index("trip_date")
    expected = load_expected_frame(data_dir, "holiday_activities").dropna(
        subset="pct_change_trips"
    )
    assert sorted(actual.index) == list(expected.trip_date)

    days = load_expected_frame(data_dir, "holiday_dates").merge(
        load_expected_frame(data_dir, "daily_metrics")
    )
    for holiday, group in days[days.baseline_days > 0].groupby("holiday_date"):
        trips_by_taxi = group.pivot_table(
            "total_trips", "taxi_id", "is_baseline", "sum", fill_value=0
        )
        holiday_trips = trips_by_taxi[False]
        baseline = trips_by_taxi[True] / int(group.baseline_days.iloc[0])
        ratio = holiday_trips.sum() / baseline.sum()
        row = actual.loc[holiday]
        assert (row.taxis, row.pct_change_trips) == (
            len(trips_by_taxi),
            pytest.approx(ratio - 1),
        )
        assert 0 <= row.std_error < np.inf
        if len(trips_by_taxi) >= 100 and baseline.max() <= baseline.sum() / 5:
            assert row.std_error == pytest.approx(
                np.linalg.norm(holiday_trips - ratio * baseline) / baseline.sum(),
                rel=0.25,
            )


def test_empty_input_returns_no_estimates(spark, empty_dir):
    futures = submit_cases(
        lambda job: JOBS[job](spark, empty_dir).collect(), discover_jobs("estimates")
    )
    assert {job: future.result() for job, future in futures.items()} == dict.fromkeys(
        futures, []
    )
