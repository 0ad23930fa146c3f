"""Approximate metrics from mergeable sketches, whose size is independent of the number of trips or taxis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_literal, month_of
from fleetmeter.functions.numbers import zero_if_null, ratio
from fleetmeter.models.overworkers import (
    is_overworker,
    overworker_score,
    read_workloads,
)
from fleetmeter.models.staging import (
    clean_trips,
    has_both_tracts,
    read_staged_trips,
    trip_date,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import (
    ROLLING_MONTHS,
    build_date_spine,
    get_latest_date,
)
from fleetmeter.sources.schemas import DROPOFF_TRACT, PICKUP_TRACT, START
from fleetmeter.sources.tables import read_trips

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Quantile sketches have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
PERCENTILE_STEPS = 500
# With this many counters, the error in a route's count is at most 0.02% of all trips.
TRACKED_ROUTES = 20_000
# Midpoint of two limits: routes at or above 0.1% must be reported, and routes below 0.05% must not be.
BUSY_ROUTE_SHARE = 0.00075
_PARTIAL_SKETCHES = 64

TRIP_MEASURES = ("trip_seconds", "trip_miles", "fare", "tips")
TRIP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_taxis(trips: DataFrame) -> DataFrame:
    """Estimate distinct taxis over each calendar date's trailing 7 days, 28 days and three months, within 5%.

    Trips are scanned once to build one sketch per date; each window is then a union of daily sketches.
    """
    daily_sketches = materialize(
        trips.groupBy(trip_date()).agg(
            F.hll_sketch_agg("taxi_id", HLL_PRECISION).alias("taxis")
        )
    )
    window_starts = {
        "taxis_7d": F.date_sub("trip_date", 6),
        "taxis_28d": F.date_sub("trip_date", 27),
        "taxis_3m": F.add_months("trip_date", -ROLLING_MONTHS),
    }
    last_window_end = F.least(
        F.date_add("active_on", 31 * ROLLING_MONTHS),
        date_literal(get_latest_date(daily_sketches, "trip_date")),
    )
    window_sketches = {
        name: F.hll_union_agg(
            F.when(F.col("active_on") >= start, F.col("taxis")),
            allowDifferentLgConfigK=True,
        )
        for name, start in window_starts.items()
    }
    estimates = (
        daily_sketches.withColumnRenamed("trip_date", "active_on")
        .repartition(
            daily_sketches.sparkSession.sparkContext.defaultParallelism,
            month_of("active_on"),
        )
        .withColumn("trip_date", F.explode(F.sequence("active_on", last_window_end)))
        .groupBy("trip_date")
        .agg(
            *(
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            )
        )
    )
    return (
        build_date_spine(daily_sketches, "trip_date")
        .join(estimates, "trip_date", "left")
        .fillna(0)
    )


def approx_trip_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, plus p50/p90/p99 within 0.05% rank error, per month and measure."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.percentile_approx(
                measure, list(TRIP_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for measure in TRIP_MEASURES
    ]
    return (
        trips.withColumn("trip_seconds", F.col("trip_seconds").cast("double"))
        .groupBy(month_of(START).alias("month"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("month", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(TRIP_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_overworker_scores(workloads: DataFrame) -> DataFrame:
    """Score overworkers using a working-hours percentile estimated from a quantile sketch, within 0.01.

    The fraction of evenly spaced quantiles below a taxi's hours approximates its rank, avoiding a global sort.
    """
    workloads = materialize(workloads)
    hours = F.col("total_working_hours")
    probabilities = F.expr(
        f"array({', '.join(f'{(step + 0.5) / PERCENTILE_STEPS}D' for step in range(PERCENTILE_STEPS))})"
    )
    fleet_stats = workloads.agg(
        F.struct(
            F.count("*").alias("taxis"),
            F.count(hours).alias("timed"),
            F.percentile_approx(hours, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    ).scalar()
    fraction_below = (
        F.size(F.filter("fleet.quantiles", lambda quantile: quantile < hours))
        / PERCENTILE_STEPS
    )
    non_null_count_below = F.least(
        F.rint(fraction_below * F.col("fleet.timed")), F.col("fleet.timed") - 1
    )
    percentile = zero_if_null(
        ratio(
            F.col("fleet.taxis") - F.col("fleet.timed") + non_null_count_below,
            F.col("fleet.taxis") - 1,
        )
    )
    return (
        workloads.filter(is_overworker())
        .withColumn("fleet", fleet_stats)
        .select(
            "taxi_id",
            hours,
            "long_shift_pct",
            "short_break_pct",
            percentile.alias("hours_percentile"),
        )
        .withColumn("overworker_score", overworker_score("hours_percentile"))
    )


def approx_busiest_routes(trips: DataFrame) -> DataFrame:
    """Find routes between census tracts with about 0.1% or more of the trips, using a frequent-items sketch.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    tract_columns = [PICKUP_TRACT, DROPOFF_TRACT]
    top_k = int(1 / BUSY_ROUTE_SHARE) * 2
    merge_bucket = F.pmod(F.spark_partition_id(), _PARTIAL_SKETCHES).alias("merger")
    estimates_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (route, estimated_trips)"
    )
    return (
        trips.filter(has_both_tracts())
        .select(F.concat_ws(" ", *tract_columns).alias("route"), merge_bucket)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {TRACKED_ROUTES}) AS sketch"),
            F.count("*").alias("trips"),
        )
        # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
        .groupBy(F.lit("all routes"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_ROUTES}) AS sketch"),
            F.sum("trips").alias("total_trips"),
        )
        .filter(F.col("total_trips") > 0)
        .selectExpr(estimates_sql, "total_trips")
        .filter(F.col("estimated_trips") >= BUSY_ROUTE_SHARE * F.col("total_trips"))
        .select(
            *(
                F.split("route", " ")[index].cast("long").alias(name)
                for index, name in enumerate(tract_columns)
            ),
            "estimated_trips",
            "total_trips",
        )
    )


def run_approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the active fleet over each day's trailing week, four weeks and three months."""
    return approx_active_taxis(clean_trips(read_trips(spark, data_dir)))


def run_approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of trip duration, distance, fare and tip."""
    return approx_trip_quantiles(read_staged_trips(spark, data_dir))


def run_approx_overworker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score overworkers without a global sort, for fast refreshes of very large fleets."""
    return approx_overworker_scores(read_workloads(spark, data_dir))


def run_approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest routes between census tracts without counting every route."""
    return approx_busiest_routes(
        read_staged_trips(spark, data_dir, where=has_both_tracts())
    )
