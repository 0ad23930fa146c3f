"""Demand reports by community area. Window functions here run over area- or route-level aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import SECONDS_PER_HOUR, whole_minutes
from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio
from fleetmeter.models.sessions import (
    DEFAULT_SHIFT_RULES,
    ShiftRules,
    build_trip_sequence,
)
from fleetmeter.models.staging import (
    EARNINGS_COLUMNS,
    REVENUE_COLUMNS,
    read_staged_trips,
    start_hour,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.ranking import dense_rank, compute_medians, with_ranks
from fleetmeter.sources.schemas import DROPOFF_AREA, END, PICKUP_AREA, START
from fleetmeter.sources.tables import read_table, read_trips

ROUTE_COLUMNS = [PICKUP_AREA, DROPOFF_AREA]


def compute_hourly_demand_by_area(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate trips, taxis and revenue per pickup area and hour of day, and flag each area's peak hour."""
    area_window = Window.partitionBy(PICKUP_AREA)
    area_names = areas.select(F.col("community_area").alias(PICKUP_AREA), "area_name")
    return (
        trips.filter(F.col(PICKUP_AREA).isNotNull())
        .groupBy(PICKUP_AREA, start_hour())
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("taxi_id").alias("taxis"),
            exact_sum(*REVENUE_COLUMNS).alias("revenue"),
        )
        .join(area_names, PICKUP_AREA, "left")
        .select(
            PICKUP_AREA,
            "start_hour",
            "area_name",
            "trips",
            "taxis",
            "revenue",
            ratio("trips", F.sum("trips").over(area_window)).alias("share_of_area"),
            ratio("trips", F.sum("trips").over(Window.partitionBy("start_hour"))).alias(
                "share_of_hour"
            ),
            (
                F.row_number().over(area_window.orderBy(F.desc("trips"), "start_hour"))
                == 1
            ).alias("is_peak_hour"),
        )
    )


def rank_areas_by_pickups(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Rank every area found in `areas` or `trips` by pickups, and include its drop-offs and net inflow."""
    unpivot_sql = f"stack(2, {PICKUP_AREA}, true, {DROPOFF_AREA}, false) AS (community_area, is_pickup)"
    area_totals = (
        trips.selectExpr(*REVENUE_COLUMNS, unpivot_sql)
        .filter(F.col("community_area").isNotNull())
        .groupBy("community_area")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
            exact_sum(*REVENUE_COLUMNS, where="is_pickup").alias("pickup_revenue"),
        )
    )
    all_areas = materialize(areas.join(area_totals, "community_area", "full").fillna(0))
    metrics = all_areas.select(
        "community_area",
        "area_name",
        "district",
        "pickups",
        "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_inflow"),
        "pickup_revenue",
        ratio("pickups", all_areas.agg(F.sum("pickups")).scalar()).alias(
            "pickup_share"
        ),
    )
    return with_ranks(metrics, {"rank_by_pickups": dense_rank(F.col("pickups"))})


def summarize_area_routes(trips: DataFrame) -> DataFrame:
    """Compute trip volume, return traffic, exact median duration and earnings rates for each area-to-area route."""
    duration_histogram = materialize(
        trips.filter(F.col(PICKUP_AREA).isNotNull() & F.col(DROPOFF_AREA).isNotNull())
        .groupBy(*ROUTE_COLUMNS, F.col("trip_seconds").alias("value"))
        .agg(
            F.count("*").alias("value_rows"),
            F.count("trip_miles").alias("measured_trips"),
            exact_sum("trip_miles").alias("miles"),
            exact_sum(*EARNINGS_COLUMNS).alias("earnings"),
        )
    )
    routes = duration_histogram.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("value_rows").alias("trips"),
        (F.sum(F.col("value") * F.col("value_rows")) / SECONDS_PER_HOUR).alias("hours"),
        ratio(exact_sum("miles"), F.sum("measured_trips")).alias("avg_miles"),
        exact_sum("earnings").alias("earnings"),
    )
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    outbound_trips = F.when(
        F.col(PICKUP_AREA) != F.col(DROPOFF_AREA), F.col("trips")
    ).otherwise(0)
    return routes.join(
        compute_medians(duration_histogram, ROUTE_COLUMNS, "median_seconds"),
        ROUTE_COLUMNS,
    ).select(
        *ROUTE_COLUMNS,
        "trips",
        (bidirectional_trips - outbound_trips).alias("return_trips"),
        ratio("trips", F.sum("trips").over(Window.partitionBy(PICKUP_AREA))).alias(
            "share_of_pickups"
        ),
        "median_seconds",
        "avg_miles",
        ratio("earnings", "trips").alias("earnings_per_trip"),
        ratio("earnings", "hours").alias("earnings_per_trip_hour"),
    )


def dropoff_waits(
    raw_trips: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES
) -> DataFrame:
    """Compute wait times, next-trip earnings and the share of same-area pickups per drop-off area and hour.

    A drop-off ends its session, is overlapped by the next trip, or is followed by it; only the last case has a wait.
    """
    group_keys = [DROPOFF_AREA, "dropoff_hour"]
    wait_minutes = whole_minutes(END, f"next.{START}")
    # The wait is null at the end of a session and -1 for any overlap.
    wait_value = F.when(
        wait_minutes <= rules.gap_minutes, F.greatest(wait_minutes, F.lit(-1))
    ).alias("value")
    wait_histogram = materialize(
        build_trip_sequence(
            raw_trips, "unique_key", "earnings", DROPOFF_AREA, PICKUP_AREA
        )
        .with_next(START, "earnings", PICKUP_AREA)
        .dropna(subset=[END, DROPOFF_AREA])
        .groupBy(DROPOFF_AREA, F.hour(END).alias("dropoff_hour"), wait_value)
        .agg(
            F.count("*").alias("value_rows"),
            exact_sum("next.earnings").alias("earnings"),
            F.count_if(F.col(f"next.{PICKUP_AREA}") == F.col(DROPOFF_AREA)).alias(
                "stays"
            ),
        )
    )

    def sum_where(expr: str, condition: str = "value >= 0") -> Column:
        return zero_if_null(F.expr(f"sum({expr}) FILTER (WHERE {condition})"))

    followed_count = sum_where("value_rows")
    metrics = wait_histogram.groupBy(*group_keys).agg(
        F.sum("value_rows").alias("dropoffs"),
        sum_where("value_rows", "value IS NULL").alias("session_ends"),
        sum_where("value_rows", "value < 0").alias("overlapped"),
        followed_count.alias("followed"),
        ratio(sum_where("value * value_rows"), followed_count).alias(
            "avg_wait_minutes"
        ),
        ratio(exact_sum("earnings", where="value >= 0"), followed_count).alias(
            "next_trip_earnings"
        ),
        ratio(sum_where("stays"), followed_count).alias("same_area_share"),
    )
    median_column = "median_wait_minutes"
    median_waits = compute_medians(
        wait_histogram.filter("value >= 0").select(*group_keys, "value", "value_rows"),
        group_keys,
        median_column,
    )
    return metrics.join(median_waits, group_keys, "left").select(
        *metrics.columns[:-2], median_column, *metrics.columns[-2:]
    )


def run_hourly_demand_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's hourly demand and flag its peak hour."""
    return compute_hourly_demand_by_area(
        read_staged_trips(spark, data_dir),
        read_table(spark, data_dir, "community_areas"),
    )


def run_popular_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the areas by pickups and report their net inflow or outflow of taxis."""
    return rank_areas_by_pickups(
        read_staged_trips(spark, data_dir),
        read_table(spark, data_dir, "community_areas"),
    )


def run_area_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, return traffic, duration and earnings per area-to-area route, for route recommendations."""
    return summarize_area_routes(read_staged_trips(spark, data_dir))


def run_dropoff_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times and next-trip metrics per drop-off area and hour, for repositioning recommendations."""
    return dropoff_waits(read_trips(spark, data_dir))
