"""Estimate the uncertainty of holiday effects by bootstrapping over taxis."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import zero_if_null, ratio, relative_change
from fleetmeter.models.daily import TAXI_DAY_KEY, holiday_calendar, read_taxi_days
from fleetmeter.models.holidays import (
    expand_holiday_windows,
    baseline_value,
    target_date_value,
)
from fleetmeter.sources.tables import read_table

# The relative error of the standard error estimate is about 1 / sqrt(2 * RESAMPLES), here 3.5%.
RESAMPLES = 400

# Poisson(1) CDF, truncated once it is within 1e-9 of 1.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def _bootstrap_weight(seed: int) -> Column:
    """Return a taxi's Poisson(1) weight in a resample, hash-based so it is deterministic across runs and retries."""
    hash_sql = f"xxhash64({seed}, taxi_hash, resample)"
    return F.expr(
        " + ".join(
            f"int({hash_sql} > {int((2 * cum_prob - 1) * 2**63)}L)"
            for cum_prob in _POISSON_CDF
        )
    )


def holiday_impact_uncertainty(
    taxi_days: DataFrame, holidays: DataFrame, resamples: int = RESAMPLES, seed: int = 1
) -> DataFrame:
    """Compute each holiday's relative change in trips from its baseline, with a bootstrap standard error.

    The Poisson bootstrap draws each taxi's weight independently, so all resamples are aggregated in one pass
    without collecting a holiday's taxis in a single task. Resample 0 is the original sample.
    """
    taxi_totals = (
        expand_holiday_windows(taxi_days.select(*TAXI_DAY_KEY, "total_trips"), holidays)
        .filter(F.col("baseline_days") > 0)
        .groupBy("holiday_date", "baseline_days", "taxi_id")
        .agg(
            zero_if_null(target_date_value("total_trips")).alias("holiday_trips"),
            zero_if_null(F.sum(baseline_value("total_trips"))).alias("baseline_trips"),
        )
        .withColumn("taxi_hash", F.xxhash64("taxi_id"))
    )
    is_original_sample = F.col("resample") == 0
    weight = F.col("weight")
    avg_baseline_trips = ratio(F.sum(weight * F.col("baseline_trips")), "baseline_days")
    resample_changes = (
        taxi_totals.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn(
            "weight", F.when(is_original_sample, 1).otherwise(_bootstrap_weight(seed))
        )
        .groupBy("holiday_date", "baseline_days", "resample")
        .agg(
            relative_change(
                F.sum(weight * F.col("holiday_trips")), avg_baseline_trips
            ).alias("change"),
            F.count("*").alias("taxis"),
        )
    )
    return (
        resample_changes.join(F.broadcast(holiday_calendar(holidays)), "holiday_date")
        .groupBy(F.col("holiday_date").alias("trip_date"), "holiday_name")
        .agg(
            F.max(F.when(is_original_sample, F.col("change"))).alias(
                "pct_change_trips"
            ),
            F.max("taxis").alias("taxis"),
            zero_if_null(
                F.stddev_samp(F.when(~is_original_sample, F.col("change")))
            ).alias("std_error"),
        )
    )


def run_holiday_impact_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of each holiday's change in trips, to distinguish real effects from noise."""
    return holiday_impact_uncertainty(
        read_taxi_days(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
