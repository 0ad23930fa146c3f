"""Test the physical plan properties that the core models rely on for performance at scale."""

import re
import shutil

import pytest

from fleetmeter.functions.numbers import round_for_ranking
from fleetmeter.jobs import JOBS
from fleetmeter.models.daily import read_taxi_days, taxi_days
from fleetmeter.models.sessions import read_work_sessions
from fleetmeter.models.staging import (
    get_latest_trips,
    read_staged_trips,
    with_trip_date,
)
from fleetmeter.operators.ranking import dense_rank, with_ranks
from fleetmeter.sources.schemas import START
from fleetmeter.sources.tables import read_trips, table_path
from tests.compare import values
from tests.data import make_df, trip


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_daily_metrics_use_one_scan_and_one_shuffle(spark, odd_dir, final_plan):
    plan = final_plan(read_taxi_days(spark, odd_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


def test_sessions_scan_once_and_skip_session_id_shuffle_when_unused(
    spark, odd_dir, final_plan
):
    sessions_df = read_work_sessions(spark, odd_dir)
    plan_with_id = final_plan(sessions_df)
    plan_without_id = final_plan(sessions_df.drop("session_id"))
    assert (
        plan_with_id.count("FileScan"),
        count_shuffles(plan_with_id),
        count_shuffles(plan_without_id),
    ) == (1, 3, 2)


@pytest.mark.parametrize("job", ["trip_breaks", "shift_hour_productivity"])
def test_self_join_reuses_single_scan(spark, odd_dir, final_plan, job):
    assert final_plan(JOBS[job](spark, odd_dir)).count("FileScan") == 1


def test_staging_deduplicates_and_prunes_columns_before_shuffle(
    spark, odd_dir, final_plan
):
    pre_shuffle_lines = (
        final_plan(read_staged_trips(spark, odd_dir).select("fare"))
        .split("- Exchange ")[1]
        .splitlines()
    )
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_lines[1])
    projection = next(line for line in pre_shuffle_lines if "Project" in line).split(
        "xxhash64"
    )[0]
    assert re.findall(r"(\w+)#", projection) == [START, "fare"]


def test_ranking_avoids_single_partition_exchange(spark, odd_dir, final_plan):
    ranked_df = with_ranks(
        read_taxi_days(spark, odd_dir),
        {"place": dense_rank(round_for_ranking("total_tips"))},
    )
    assert "SinglePartition" not in final_plan(ranked_df)


def write_partitioned_by_date(trips_df, data_dir) -> None:
    with_trip_date(trips_df).write.partitionBy("trip_date").parquet(
        table_path(data_dir, "taxi_trips")
    )


def test_get_latest_trips_uses_partition_pruning(spark, tmp_path, final_plan):
    write_partitioned_by_date(
        make_df(
            spark, [trip("2022-01-01"), trip("2023-05-31"), trip("2023-06-30", fare=0)]
        ),
        tmp_path,
    )
    recent_df, period = get_latest_trips(read_trips(spark, tmp_path))
    assert str(period.end) == "2023-05-31"
    assert re.search(
        r"PartitionFilters: \[[^]]*trip_date#\d+ >= 2023-02-28",
        final_plan(taxi_days(recent_df)),
    )
