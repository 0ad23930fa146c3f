"""Force the code paths for skewed taxi-days and large joins on small data and check that results are unchanged."""

from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetmeter.jobs import JOBS
from fleetmeter.models.daily import TAXI_DAY_KEY
from fleetmeter.models.sessions import plan_time_slices, build_trip_sequence
from fleetmeter.models.staging import clean_trips
from fleetmeter.operators import crowding, joins
from fleetmeter.sources.schemas import END, START
from fleetmeter.sources.tables import read_trips
from tests.compare import assert_same_table, expected, submit_cases, get_selected_params
from tests.data import at, write_data_folder
from tests.odd_data import generate_edge_case_tables

SLICING_JOBS = [
    *(
        "daily_metrics",
        "work_sessions",
        "trip_breaks",
        "rest_rule_revenue_cost",
        "shift_hour_productivity",
    ),
    *(
        "session_utilization",
        "overlapping_trips",
        "hourly_supply_and_demand",
        "dropoff_waits",
    ),
]


@pytest.fixture(scope="module", autouse=True)
def everything_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(crowding, "MIN_SHARE_ROWS", 1)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        yield


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Write skewed edge-case datasets: a third of the rows share a taxi-day or are duplicates and versions of one trip."""
    tables = generate_edge_case_tables()
    rng = Random(1)
    trips = tables["taxi_trips"]
    same_day_trips = []
    for row in rng.sample(trips, len(trips) // 2):
        start = at("2023-05-02") + timedelta(minutes=rng.randrange(0, 1440, 5))
        end = rng.choice(
            [None, start - timedelta(hours=5), *[start + timedelta(minutes=15)] * 60]
        )
        same_day_trips.append(row | {"taxi_id": "taxi-9", START: start, END: end})
    hot_key_trip = same_day_trips[0] | {
        "unique_key": "popular",
        "trip_seconds": 600,
        "fare": 10,
    }
    end_times = [None, *[hot_key_trip[START] + timedelta(minutes=15)] * 9]
    same_key_trips = [
        hot_key_trip | {"tips": i % 700, END: end_times[i % 10]}
        for i in range(len(same_day_trips))
    ]
    return {
        name: write_data_folder(
            tmp_path_factory.mktemp(name),
            **tables | {"taxi_trips": trips + skewed_trips},
        )
        for name, skewed_trips in (
            ("one_day", same_day_trips),
            ("one_trip", same_key_trips),
        )
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return submit_cases(
        lambda case: JOBS[case[0]](spark, folders[case[1]]).toArrow(),
        get_selected_params(request, "job", "data"),
    )


@pytest.mark.parametrize(
    ("job", "data"),
    [*product(SLICING_JOBS, ["one_day", "one_trip"])],
)
def test_job_matches_reference_sql(results, folders, job, data):
    assert_same_table(results[job, data].result(), expected(folders[data], job))


def test_skewed_taxi_day_is_split_into_small_time_slices(spark, folders):
    raw_df = read_trips(spark, folders["one_day"])
    slice_plan = plan_time_slices(raw_df)
    slice_counts_df = (
        clean_trips(raw_df).groupBy(*TAXI_DAY_KEY, slice_plan.number).count()
    )
    assert slice_plan.is_even
    assert (
        slice_counts_df.agg(F.max("count")).first()[0]
        < raw_df.count() / crowding.MIN_PARTITIONS
    )


def test_trips_with_same_start_time_are_split_by_remaining_sort_keys(spark, folders):
    raw_df = read_trips(spark, folders["one_trip"])
    slice_counts_df = (
        build_trip_sequence(raw_df).trips.groupBy(*TAXI_DAY_KEY, "slice").count()
    )
    assert not plan_time_slices(raw_df).is_even
    assert (
        slice_counts_df.agg(F.max("count")).first()[0]
        < raw_df.count() / crowding.MIN_PARTITIONS
    )


def test_range_slices_are_ordered_balanced_and_stable_across_actions(spark):
    df = spark.range(26_000, numPartitions=4).withColumn(
        "place", F.nullif("id", F.lit(20_000))
    )
    slice_plan = crowding.SlicePlan(
        F.lit(0), is_even=False, in_crowded_group=F.col("id") >= 400
    )
    sliced_df = crowding.with_range_slices(df, ["place"], slice_plan)
    actual = sliced_df.orderBy("place").collect()
    slice_ids = [row.slice for row in actual if row.id >= 400]
    assert sorted(row.id for row in actual) == list(range(26_000))
    assert {row.slice for row in actual if row.id < 400} == {0}
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 2 * len(slice_ids) / len(set(slice_ids))
    assert set(sliced_df.collect()) == set(actual)
