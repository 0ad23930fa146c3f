"""Test that jobs shuffle only the required rows and columns, even when broadcast joins are disabled."""

import math
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fleetmeter.jobs import JOBS
from fleetmeter.models.daily import taxi_days
from fleetmeter.models.staging import stage_trips
from fleetmeter.operators import joins, sieve
from fleetmeter.sources.tables import read_trips
from fleetmeter.storage.tables import monthly_layout
from tests.compare import assert_same_table, values
from tests.data import at, make_df, trip, update, make_delete_update, write_data_folder

TRIP_COUNT, PADDING = 1000, 4000
# Lower bound on the bytes written by one shuffle of all padded trips.
TOTAL_PADDING_BYTES = TRIP_COUNT * PADDING


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def shuffling_little(spark):
    """Provide a helper that runs a callable, asserts its shuffle files are under a size limit and returns its result."""
    local_dir = Path(spark.conf.get("spark.local.dir"))

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    def run_with_shuffle_limit(
        action: Callable, max_bytes: float = TOTAL_PADDING_BYTES / 4
    ):
        existing_files = set(local_dir.glob("*/*/shuffle_*.data"))
        result = action()
        assert (
            sum(
                map(
                    get_file_size,
                    set(local_dir.glob("*/*/shuffle_*.data")) - existing_files,
                )
            )
            < max_bytes
        )
        return result

    assert any(local_dir.glob("blockmgr-*"))
    return run_with_shuffle_limit


def make_padded_trips(column: str) -> list[dict]:
    """Generate six weeks of trips for ten taxis, padding `column` with incompressible data to expose shuffles."""
    rng = Random(0)
    start_times = (
        at("2023-03-01") + timedelta(hours=hour) for hour in range(TRIP_COUNT)
    )
    trips = (trip(start, taxi=f"taxi-{start.hour % 10}") for start in start_times)
    return [row | {column: rng.randbytes(PADDING // 2).hex()} for row in trips]


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    """Write padded trips with one exact duplicate and one key conflict, plus updates covering every week."""
    trips = make_padded_trips("pickup_location")
    updates = [
        update(i, "2023-06-01", row | {"fare": 20})
        for i, row in enumerate(trips[::100])
    ]
    updates.append(make_delete_update(99, "2023-06-02", trips[3]["unique_key"]))
    trips += [trips[1], trips[2] | {"fare": 11}]
    return write_data_folder(
        tmp_path_factory.mktemp("padded"), taxi_trips=trips, trip_updates=updates
    )


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_bloom_filter_split_has_no_lost_rows_or_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    keys_df = spark.range(0, 2000, 10).select(F.col("id").cast("int"))
    matched, unmatched = (
        values(df, "id")
        for df in sieve.split_by_bloom_filter(spark.range(2000), ["id"], keys_df)
    )
    assert sorted(matched + unmatched) == list(range(2000))
    assert matched == list(range(0, 2000, 1 if words == 1 else 10))


def test_load_handles_more_partitions_per_task_than_open_file_limit(spark, warehouse):
    df = spark.range(120, numPartitions=1).selectExpr(
        "id", "add_months(DATE'2020-01-01', int(id % 40)) AS day"
    )
    table = warehouse.table("live", "days", monthly_layout("day"))
    original_conf = spark.conf.getAll
    table.load(df)
    assert values(table.read(), "id") == list(range(120))
    assert values(table.read(["2020-02-01"]), "id") == [1, 41, 81]
    assert spark.conf.getAll == original_conf


def test_staging_normalizes_negative_zero_with_and_without_duplicates(spark):
    rows = [
        trip(tips=-0.0),
        trip(unique_key="copy", tips=-0.0),
        trip(unique_key=" copy", tips=0.0),
    ]
    assert [
        math.copysign(1, tips)
        for tips in values(stage_trips(make_df(spark, rows)), "tips")
    ] == [1, 1]


def test_overlapping_trips_deduplicates_without_extra_shuffle(spark, tmp_path, capsys):
    trips = [trip("2023-03-01 23:55"), trip("2023-03-02 00:00")]
    overlaps_df = JOBS["overlapping_trips"](
        spark, write_data_folder(tmp_path, taxi_trips=trips * 2)
    )
    assert overlaps_df.collect() == [("cab", 2, 2, 2, at("2023-03-02 00:00"))]
    overlaps_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("- Exchange ") == 2
    )


def parquet_bytes(directory) -> int:
    return sum(
        file.stat().st_size
        for file in Path(urlparse(str(directory)).path).rglob("part-*.parquet")
    )


def test_pre_aggregated_taxi_days_match_single_shuffle_result(spark, odd_dir):
    raw_df = read_trips(spark, odd_dir)
    assert_same_table(taxi_days(raw_df, presum=True), taxi_days(raw_df))
