"""Audits for issues that can inflate earnings rankings: outlier meter readings and rides duplicated across taxi ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import SECONDS_PER_HOUR, date_of
from fleetmeter.functions.numbers import exact_sum, zero_if_null, row_total
from fleetmeter.models.earners import rank_earnings
from fleetmeter.models.staging import (
    REVENUE_COLUMNS,
    clean_trips,
    get_latest_trips,
    stage_by_fingerprint,
)
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.schemas import DROPOFF_AREA, END, PICKUP_AREA, START
from fleetmeter.sources.tables import read_trips

# Plausibility limits: a maximum average speed, and a maximum charge of the allowance plus a rate per metered minute.
MAX_MILES_PER_HOUR = 100
CHARGE_ALLOWANCE = 100
MAX_CHARGE_PER_MINUTE = 5

# Columns that identify the same ride, regardless of the key and taxi id it is reported under.
RIDE_MATCH_COLUMNS = [
    START,
    END,
    "trip_seconds",
    "trip_miles",
    PICKUP_AREA,
    DROPOFF_AREA,
    *REVENUE_COLUMNS,
]


def is_overcharged(amount: Column) -> Column:
    """Return whether an amount exceeds the maximum plausible charge for a staged trip's metered duration."""
    return (
        amount > CHARGE_ALLOWANCE + F.col("trip_seconds") / 60 * MAX_CHARGE_PER_MINUTE
    )


def is_implausible() -> Column:
    """Return whether a staged trip's distance or total charge is too high for its metered duration."""
    too_fast = (
        F.col("trip_miles")
        > F.col("trip_seconds") / SECONDS_PER_HOUR * MAX_MILES_PER_HOUR
    )
    return too_fast.eqNullSafe(True) | is_overcharged(row_total(*REVENUE_COLUMNS))


def find_implausible_revenue(trips: DataFrame) -> DataFrame:
    """Return the taxis that have implausible trips, comparing revenue and rank with and without all such trips."""
    revenue_by_taxi = (
        trips.withColumn("is_implausible", is_implausible())
        .groupBy("taxi_id")
        .agg(
            F.count_if("is_implausible").alias("implausible_trips"),
            exact_sum(*REVENUE_COLUMNS).alias("total_revenue"),
            zero_if_null(exact_sum(*REVENUE_COLUMNS, where="NOT is_implausible")).alias(
                "plausible_revenue"
            ),
        )
    )
    return (
        rank_earnings(revenue_by_taxi, "total_revenue", "plausible_revenue")
        .filter(F.col("implausible_trips") > 0)
        .withColumn(
            "ranks_gained",
            F.col("rank_by_plausible_revenue") - F.col("rank_by_total_revenue"),
        )
    )


def find_mirrored_taxi_ids(trips: DataFrame) -> DataFrame:
    """Return the taxi ids that report the same rides as another id, which double-counts their revenue.

    Each id is matched to the smallest id that reports the ride, which avoids a pairwise join of the ride's ids.
    `trips` does not need to be deduplicated.
    """
    ride_hash = F.xxhash64(
        *(column for name in RIDE_MATCH_COLUMNS for column in (name, F.isnull(name)))
    ).alias("ride_hash")
    ride_keys = [START, "ride_hash"]
    reported_rides = trips.select(START, ride_hash, "taxi_id")
    # Comparing hashes finds the few shared rides without shuffling the taxi ids of all other rides.
    has_multiple_ids = F.min(F.xxhash64("taxi_id")) != F.max(F.xxhash64("taxi_id"))
    shared_rides = (
        reported_rides.groupBy(*ride_keys)
        .agg(has_multiple_ids.alias("is_shared"))
        .filter("is_shared")
    )
    duplicate_rides = materialize(
        reported_rides.join(
            prepare_lookup(shared_rides), ride_keys, "left_semi"
        ).distinct()
    )
    return (
        duplicate_rides.join(
            prepare_lookup(
                duplicate_rides.groupBy(*ride_keys).agg(
                    F.min("taxi_id").alias("mirrored_id")
                )
            ),
            ride_keys,
        )
        .filter(F.col("taxi_id") != F.col("mirrored_id"))
        .groupBy("taxi_id", "mirrored_id")
        .agg(
            F.count("*").alias("shared_rides"),
            F.min(date_of(START)).alias("first_date"),
            F.max(date_of(START)).alias("last_date"),
        )
    )


def run_implausible_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how outlier meter readings affect taxis' revenue ranks for the latest three months."""
    recent_trips, _ = get_latest_trips(read_trips(spark, data_dir))
    return find_implausible_revenue(stage_by_fingerprint(recent_trips))


def run_mirrored_taxi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi ids that duplicate another id's rides under new keys, which key uniqueness tests cannot detect."""
    return find_mirrored_taxi_ids(clean_trips(read_trips(spark, data_dir)))
