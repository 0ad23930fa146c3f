"""Test fitted models against direct NumPy solutions, and predictions against holdout data and naive baselines."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fleetmeter.jobs import JOBS, discover_jobs
from fleetmeter.learning.clusters import FEATURES, work_pattern_clusters
from fleetmeter.learning.earning_factors import PENALTY, taxi_earning_factors
from fleetmeter.learning.predictions import (
    predict_long_shifts,
    predict_tips,
    taxi_tip_performance,
)
from fleetmeter.learning.recommendations import (
    NUM_RECOMMENDATIONS,
    recommend_zones_and_shifts,
    aggregate_taxi_slots,
)
from fleetmeter.models.sessions import work_sessions
from fleetmeter.models.staging import (
    TIP_RECORDING_PAYMENTS,
    get_latest_trip_date,
    get_latest_trips,
)
from fleetmeter.reports.coaching import COACHED, draw_coaching_pilot
from fleetmeter.reports.earnings import find_efficient_taxis
from fleetmeter.sources.schemas import DROPOFF_TRACT, PICKUP_AREA, PICKUP_TRACT, START
from fleetmeter.sources.tables import create_literal_df, read_table, read_trips
from tests.compare import load_expected_frame, submit_cases, values
from tests.data import make_df, trip, write_data_folder
from tests.odd_data import LAST_DAY, generate_edge_case_tables

OPEN_JOBS = [
    *(name for name in discover_jobs("learning") if name != "company_alias_groups"),
    "draw_coaching_pilot",
]


def run_all(spark, data_dir, jobs):
    futures = submit_cases(
        lambda job: JOBS[job](spark, data_dir).toArrow().to_pandas(), jobs
    )
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def sample_result(spark, sample_dir):
    return run_all(spark, sample_dir, OPEN_JOBS)


@pytest.fixture(scope="module")
def odd_result(spark, odd_dir):
    return run_all(spark, odd_dir, OPEN_JOBS)


@pytest.fixture(scope="module")
def large_result(spark, large_dir):
    return run_all(spark, large_dir, ["forecast_daily_demand", "forecast_area_demand"])


@pytest.fixture(params=["sample", "odd"])
def city(request):
    """Return a dataset's directory and a function that looks up a job's result for that dataset."""
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_result"
    )


def solve_ridge_effects(
    levels: pd.DataFrame, target: pd.Series, penalty: float
) -> pd.Series:
    """Solve the ridge normal equations and return the coefficient for each (column, level) pair."""
    terms = levels.astype(object).stack().dropna()
    codes, names = pd.factorize(
        pd.Series(list(zip(terms.index.get_level_values(1), terms)))
    )
    design_entries = pd.DataFrame(
        {"row": terms.index.get_level_values(0), "code": codes}
    )
    pairs = design_entries.merge(design_entries, on="row")
    normal_matrix = penalty * np.eye(len(names))
    np.add.at(normal_matrix, (pairs.code_x, pairs.code_y), 1)
    target_sums = np.bincount(codes, (target - target.mean())[design_entries.row])
    return pd.Series(
        np.linalg.solve(normal_matrix, target_sums), pd.MultiIndex.from_tuples(names)
    )


def test_holiday_factors_match_ridge_solution(city):
    data_dir, result = city
    days = load_expected_frame(data_dir, "fleet_days")
    dates = pd.to_datetime(days.trip_date).dt
    levels = pd.DataFrame(
        {
            "weekday": dates.day_name(),
            "month": dates.strftime("%Y-%m"),
            "holiday": days.holiday_name,
        }
    )
    expected_factors = np.exp(
        solve_ridge_effects(levels, np.log(days.total_trips), 0.01)["holiday"]
    )
    actual = result("holiday_effect_model").set_index("holiday_name")
    assert dict(actual.trip_factor) == pytest.approx(dict(expected_factors), rel=1e-8)
    assert dict(actual.occurrences) == dict(days.holiday_name.value_counts())


def test_earning_factors_match_ridge_solution(city):
    data_dir, result = city
    trips = (
        load_expected_frame(data_dir, "priced_trips")
        .dropna(subset=PICKUP_AREA)
        .astype({"earnings": float})
    )
    trips = trips[trips.earnings > 0].assign(
        slot=lambda df: (df[PICKUP_AREA] * 24 + df.start_hour).astype(str)
    )
    effects = solve_ridge_effects(
        trips[["taxi_id", "slot"]], np.log(trips.earnings), 10
    )
    slot_effects = trips.slot.map(effects["slot"]).groupby(trips.taxi_id).mean()
    actual = result("taxi_earning_factors").set_index("taxi_id")
    assert dict(actual.trips) == dict(trips.taxi_id.value_counts())
    assert dict(actual.taxi_factor) == pytest.approx(
        dict(np.exp(effects["taxi_id"])), rel=1e-8
    )
    assert dict(actual.slot_factor) == pytest.approx(
        dict(np.exp(slot_effects)), rel=1e-8
    )


def test_earning_factors_handle_high_area_cardinality(spark):
    num_areas = 25_000
    columns = (
        "string(id % 2) AS taxi_id",
        f"id div 2 AS {PICKUP_AREA}",
        "10d + 30 * (id % 2) AS fare",
        "0d AS tips",
    )
    trips_df = spark.range(2 * num_areas).selectExpr(
        *columns, f"TIMESTAMP_NTZ'2023-03-01 08:00:00' AS {START}"
    )
    scaled_df = trips_df.withColumn(
        "fare", trips_df.fare * (1 + trips_df[PICKUP_AREA] % 7)
    )
    shrinkage = num_areas / (num_areas + PENALTY)
    assert values(taxi_earning_factors(scaled_df), "taxi_factor") == pytest.approx(
        [0.5**shrinkage, 2**shrinkage]
    )


def test_flow_scores_match_pagerank_solution(city):
    data_dir, result = city
    routes = (
        load_expected_frame(data_dir, "stage_trips")[[PICKUP_TRACT, DROPOFF_TRACT]]
        .dropna()
        .astype(int)
    )
    tracts = np.unique(routes)
    trips = pd.crosstab(routes[PICKUP_TRACT], routes[DROPOFF_TRACT]).reindex(
        index=tracts, columns=tracts, fill_value=0
    )
    transition_matrix = trips.div(trips.sum(axis=1), axis=0).fillna(0).to_numpy()
    raw_scores = np.linalg.solve(
        np.eye(len(tracts)) - 0.85 * transition_matrix.T, np.ones(len(tracts))
    )
    actual = result("area_flow_rank").sort_values("census_tract")
    assert list(actual.census_tract) == list(tracts)
    assert (list(actual.pickups), list(actual.dropoffs)) == (
        list(trips.sum(axis=1)),
        list(trips.sum()),
    )
    assert np.allclose(actual.score, raw_scores / raw_scores.sum(), rtol=1e-8, atol=0)


def test_clusters_converge_to_kmeans_fixed_point(city):
    data_dir, result = city
    actual = result("work_pattern_clusters")
    assert (
        len(actual)
        == load_expected_frame(data_dir, "taxi_workload").total_working_hours.count()
    )
    features = actual[list(FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(actual.distance, distances[range(len(actual)), actual.cluster])
    assert (actual.distance <= distances.min(axis=1) + 0.01).all()
    assert (actual.distance**2).sum() <= 0.3 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([5, 5, 5], 1), ([5, 5, 9], 2), ([5, 5.01, 5.02, 5.02, 900], 4)],
)
def test_few_or_near_duplicate_points_use_max_possible_clusters(spark, hours, clusters):
    schema = ", ".join(["taxi_id string", *(f"{name} double" for name in FEATURES)])
    workload_df = create_literal_df(
        spark,
        [(str(taxi), taxi_hours, 0.1, 0) for taxi, taxi_hours in enumerate(hours)],
        schema,
    )
    single_partition, multi_partition = (
        values(work_pattern_clusters(workload_df.repartition(n)), "taxi_id", "cluster")
        for n in (1, 3)
    )
    assert single_partition == multi_partition
    assert {cluster for _, cluster in single_partition} == set(range(clusters))


# Small counts are dominated by irreducible noise, so the forecast only has to beat the baseline on large counts.
@pytest.mark.parametrize(
    ("city", "limit"), [("sample", 1.5), ("large", 0.8)], indirect=["city"]
)
def test_daily_forecast_mae_relative_to_recent_mean_baseline(city, limit):
    data_dir, result = city
    days = load_expected_frame(data_dir, "fleet_daily_activity").sort_values(
        "trip_date"
    )
    forecast = result("forecast_daily_demand").sort_values("trip_date")
    for series, actual in (
        ("trips", days.total_trips.to_numpy()),
        ("taxis", days.active_taxi_count.to_numpy()),
    ):
        assert list(forecast[f"actual_{series}"]) == list(actual[-28:])
        mae = abs(forecast[f"predicted_{series}"] - actual[-28:]).mean(skipna=False)
        assert mae <= limit * abs(actual[-56:-28].mean() - actual[-28:]).mean()


@pytest.mark.parametrize(
    ("city", "limit"), [("sample", 1.2), ("large", 0.9)], indirect=["city"]
)
def test_hourly_forecast_mse_relative_to_recent_area_mean_baseline(city, limit):
    data_dir, result = city
    trips = load_expected_frame(data_dir, "stage_trips")
    forecast = result("forecast_area_demand")
    cutoff = forecast.hour_start.min()
    assert (
        len(forecast)
        == len(forecast.drop_duplicates(["community_area", "hour_start"]))
        == 77 * 168
    )
    assert (
        forecast.actual_trips.sum()
        == trips[trips[START] >= cutoff][PICKUP_AREA]
        .isin(forecast.community_area)
        .sum()
    )
    history = trips[
        trips[START].between(cutoff - timedelta(days=28), cutoff, inclusive="left")
    ]
    baseline = forecast.community_area.map(
        history[PICKUP_AREA].value_counts() / 672
    ).fillna(0)
    mse = ((forecast.predicted_trips - forecast.actual_trips) ** 2).mean(skipna=False)
    assert mse <= limit * ((baseline - forecast.actual_trips) ** 2).mean()


def test_tip_predictions_outperform_mean_baseline(sample_result, sample_dir):
    trips = load_expected_frame(sample_dir, "stage_trips")
    predictions = sample_result("predict_tips")
    is_training = trips[START] < trips[START].max().normalize() - timedelta(days=27)
    is_tip_recorded = trips.payment_type.str.upper().isin(TIP_RECORDING_PAYMENTS)
    assert sorted(predictions.unique_key) == sorted(
        trips.unique_key[is_tip_recorded & ~is_training]
    )
    mae = abs(predictions.predicted_tips - predictions.tips).mean(skipna=False)
    assert (
        mae
        <= 0.7
        * abs(
            trips.tips[is_tip_recorded & is_training].mean() - predictions.tips
        ).mean()
    )


def test_tip_predictions_are_robust_to_outlier_fares_and_fares_recorded_as_extras(
    spark,
):
    train_rows = [trip("2023-01-01", payment_type="Mobile", tips=2) for _ in range(5)]
    holdout_rows = [
        trip(payment_type="mobile", **charges)
        for charges in ({}, {"fare": 9000}, {"fare": 0, "extras": 10})
    ]
    assert values(
        predict_tips(make_df(spark, train_rows + holdout_rows)), "predicted_tips"
    ) == [2, 2, 2]


def test_long_shift_classifier_meets_auc_and_calibration_thresholds(sample_result):
    predictions = sample_result("predict_long_shifts")
    is_long = predictions.is_long_shift == 1
    ranks = predictions.long_shift_probability.rank()
    roc_auc = (ranks[is_long].mean() - (is_long.sum() + 1) / 2) / (~is_long).sum()
    assert roc_auc >= 0.8
    assert abs(predictions.long_shift_probability.mean() - is_long.mean()) <= 0.1


def test_long_shift_probability_equals_base_rate_for_identical_features(spark):
    end_times = {
        "a": "2023-01-01 23:00",
        "b": "2023-01-01 09:00",
        "c": "2023-01-01 09:00",
        "d": "2023-01-01 09:00",
    }
    rows = [
        *(trip("2023-01-01 08:00", end, taxi) for taxi, end in end_times.items()),
        trip(taxi="new"),
    ]
    predictions_df = predict_long_shifts(work_sessions(make_df(spark, rows)))
    assert values(predictions_df, "long_shift_probability") == [
        pytest.approx(0.25, abs=0.01)
    ]


def test_predictions_are_finite_and_have_no_target_leakage(spark, odd_result, tmp_path):
    tables = generate_edge_case_tables()
    for row in tables["taxi_trips"]:
        if row[START] and row[START] >= LAST_DAY and (row["fare"] or 0) > 1:
            row |= {
                "tips": 50,
                "trip_total": row["trip_total"] and row["trip_total"] + 50,
                PICKUP_AREA: None,
            }
    modified_data_jobs = {
        "forecast_area_demand": "predicted_trips",
        "predict_tips": "predicted_tips",
    }
    modified_result = run_all(
        spark, write_data_folder(tmp_path / "changed", **tables), modified_data_jobs
    )

    tables["taxi_trips"] += [
        trip(LAST_DAY, LAST_DAY + timedelta(hours=20), f"new-{taxi}")
        for taxi in range(50)
    ]
    appended_data_jobs = {
        "forecast_daily_demand": "predicted_taxis",
        "predict_long_shifts": "long_shift_probability",
    }
    appended_result = run_all(
        spark, write_data_folder(tmp_path / "grown", **tables), appended_data_jobs
    )

    for result, jobs in (
        (modified_result, modified_data_jobs),
        (appended_result, appended_data_jobs),
    ):
        for job, column in jobs.items():
            before, after = odd_result(job), result(job)
            if "taxi_id" in after:
                after = after[~after.taxi_id.str.startswith("new-")]
            assert (
                len(before)
                and before[column].between(0, np.inf, inclusive="left").all()
            )
            assert sorted(after[column]) == pytest.approx(
                sorted(before[column]), rel=1e-6
            ), job


def test_tip_index_shrinks_toward_fleet_average_for_small_samples(spark):
    rows = [("good", 3.0, 1.0)] * 20 + [("poor", 1.0, 1.0)] * 21 + [("lucky", 3.0, 1.0)]
    actual_df = taxi_tip_performance(
        create_literal_df(
            spark, rows, "taxi_id string, tips double, predicted_tips double"
        )
    )
    assert dict(values(actual_df, "taxi_id", "tip_index")) == pytest.approx(
        {"good": 1.25, "poor": 1 - 0.5 * 21 / 41, "lucky": 1 + 0.5 / 21}
    )


def test_recommendations_cover_most_taxis_and_predict_higher_earnings(
    sample_result, sample_dir
):
    actual = sample_result("recommend_zones_and_shifts")
    assert actual.taxi_id.nunique() >= 0.95 * len(
        load_expected_frame(sample_dir, "top_earners")
    )
    assert (
        actual.groupby("taxi_id").recommendation_no.max()
        == actual.groupby("taxi_id").size()
    ).all()
    assert not actual.duplicated(
        ["taxi_id", "community_area", "window_start_hour"]
    ).any()
    assert (actual.expected_hourly_earnings > actual.own_hourly_earnings).all()


def test_personalized_recommendations_outperform_global_baseline_on_holdout(
    spark, large_dir
):
    raw_df = read_trips(spark, large_dir)
    slot_keys = ["community_area", "window_start_hour"]
    is_holdout = raw_df[START].cast("date") > get_latest_trip_date(raw_df) - timedelta(
        weeks=4
    )
    train_df, period = get_latest_trips(raw_df.where(~is_holdout))
    areas_df = read_table(spark, large_dir, "community_areas")
    recommendations = recommend_zones_and_shifts(
        aggregate_taxi_slots(train_df), find_efficient_taxis(train_df, period), areas_df
    ).toPandas()
    baseline_rates = recommendations.groupby("taxi_id").own_hourly_earnings.first()

    def compute_gains(trips_df) -> pd.DataFrame:
        """Compute each taxi's earnings per slot in excess of its baseline earnings for the hours worked."""
        taxi_slots = aggregate_taxi_slots(trips_df).dropna().toPandas()
        return taxi_slots.assign(
            gain=taxi_slots.earnings
            - taxi_slots.hours * taxi_slots.taxi_id.map(baseline_rates)
        )

    global_top_slots = (
        compute_gains(train_df)
        .groupby(slot_keys, as_index=False)
        .gain.sum()
        .nlargest(NUM_RECOMMENDATIONS, "gain")[slot_keys]
    )
    holdout = compute_gains(raw_df.where(is_holdout))
    assert (
        holdout.merge(recommendations[["taxi_id", *slot_keys]]).gain.sum()
        > 1.1 * holdout.merge(global_top_slots).gain.sum()
        > 0
    )


def test_pilot_assigns_half_of_volume_segment_to_coaching(city):
    data_dir, result = city
    actual = result("draw_coaching_pilot")
    segments = load_expected_frame(data_dir, "efficient_earners")
    assert sorted(actual.taxi_id) == sorted(
        segments.taxi_id[segments.segment == "volume"]
    )
    assert (actual.pilot_group == COACHED).sum() == (len(actual) + 1) // 2


def test_pilot_assignment_depends_on_seed_not_partitioning(spark):
    schema = "taxi_id string, total_trips bigint, driver_earnings_per_trip double, segment string"
    segments_df = create_literal_df(
        spark, [(f"taxi-{taxi}", taxi, 1.0, "volume") for taxi in range(41)], schema
    )

    def get_coached_taxis(seed: int, num_partitions: int) -> list[str]:
        assignments_df = draw_coaching_pilot(
            segments_df.repartition(num_partitions), seed
        )
        return values(
            assignments_df.where(assignments_df.pilot_group == COACHED), "taxi_id"
        )

    assert len(get_coached_taxis(1, 1)) == 21
    assert get_coached_taxis(1, 1) == get_coached_taxis(1, 5) != get_coached_taxis(2, 1)


def test_empty_input_returns_no_rows(spark, empty_dir):
    result = run_all(spark, empty_dir, OPEN_JOBS)
    assert {job: len(result(job)) for job in OPEN_JOBS} == dict.fromkeys(OPEN_JOBS, 0)


def test_single_trip_returns_default_model_outputs(spark, tmp_path):
    single_trip = trip(
        payment_type="Mobile",
        pickup_community_area=1,
        pickup_census_tract=1,
        dropoff_census_tract=1,
    )
    result = run_all(
        spark,
        write_data_folder(
            tmp_path, **generate_edge_case_tables() | {"taxi_trips": [single_trip]}
        ),
        OPEN_JOBS,
    )
    assert list(result("predict_tips").predicted_tips.isna()) == [True]
    assert list(result("forecast_daily_demand").predicted_trips.isna()) == [True]
    assert list(result("forecast_area_demand").predicted_trips) == [0] * 6 * 168
    assert list(result("predict_long_shifts").long_shift_probability) == [0.5]
    assert list(result("area_flow_rank").score) == [1]
    assert list(result("taxi_earning_factors").taxi_factor) == [1]
