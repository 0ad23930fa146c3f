"""Demand and supply reports by date, day type and hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import (
    timestamp_at,
    date_literal,
    date_of,
    is_weekend,
    month_of,
)
from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio, relative_change
from fleetmeter.models.daily import with_holidays
from fleetmeter.models.holidays import (
    baseline_value,
    target_date_value,
    read_fleet_days,
    explode_baseline_dates,
)
from fleetmeter.models.sessions import (
    SESSION_START,
    sessionize_trips,
    build_trip_sequence,
)
from fleetmeter.models.staging import (
    REVENUE_COLUMNS,
    get_latest_trip_date,
    start_hour,
    with_trip_date,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import build_date_spine, explode_hours
from fleetmeter.sources.tables import read_table, read_trips


def fleet_daily_activity(fleet_daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return daily fleet metrics, filling date gaps with zero totals and null ratios."""
    total_columns = (
        "active_taxi_count",
        "total_trips",
        "total_revenue",
        "total_driver_earnings",
        "total_miles",
        "total_trip_hours",
    )
    active_days = materialize(fleet_daily.drop("is_holiday", "holiday_name"))
    is_missing_date = F.col("total_trips").isNull()
    return (
        with_holidays(build_date_spine(active_days, "trip_date"), holidays)
        .join(active_days, "trip_date", "left")
        .select(
            "trip_date",
            "is_holiday",
            *(
                F.when(is_missing_date, 0).otherwise(F.col(name)).alias(name)
                for name in total_columns
            ),
            "revenue_per_trip",
            "driver_earnings_per_trip",
            "hours_per_trip",
            "trips_per_taxi",
        )
    )


def compare_weekday_weekend_demand(fleet_daily: DataFrame) -> DataFrame:
    """Compare average daily demand on weekdays and weekends by month, excluding holidays."""
    day_type = F.when(is_weekend("trip_date"), "weekend").otherwise("weekday")
    weekday_trips = F.max(
        F.when(F.col("day_type") == "weekday", F.col("avg_daily_trips"))
    )
    return (
        fleet_daily.filter(F.col("is_holiday") == 0)
        .groupBy(month_of("trip_date").alias("month"), day_type.alias("day_type"))
        .agg(
            F.count("*").alias("days"),
            F.sum("total_trips").alias("total_trips"),
            exact_sum("total_revenue").alias("total_revenue"),
            F.avg("total_trips").alias("avg_daily_trips"),
            F.avg("active_taxi_count").alias("avg_daily_taxis"),
        )
        .withColumns(
            {
                "revenue_per_trip": ratio("total_revenue", "total_trips"),
                "ratio_to_weekday": ratio(
                    "avg_daily_trips", weekday_trips.over(Window.partitionBy("month"))
                ),
            }
        )
    )


def score_demand_anomalies(fleet_daily: DataFrame) -> DataFrame:
    """Score daily trips against a four-week baseline, as a z-score and as a change from the same-weekday mean."""
    baseline = baseline_value("total_trips")
    is_same_weekday = F.weekday("trip_date") == F.weekday("subject_date")
    # Merging partial aggregates can leave a tiny nonzero stddev for equal values, which would inflate the z-score.
    stddev = F.stddev_samp(baseline) * F.signum(F.max(baseline) - F.min(baseline))
    return (
        explode_baseline_dates(fleet_daily)
        .groupBy("subject_date")
        .agg(
            target_date_value("is_holiday").alias("is_holiday"),
            target_date_value("total_trips").alias("total_trips"),
            F.count(baseline).alias("baseline_days"),
            F.avg(baseline).alias("baseline_trips"),
            stddev.alias("baseline_stddev"),
            ratio(target_date_value("total_trips") - F.avg(baseline), stddev).alias(
                "z_score"
            ),
            F.avg(F.when(is_same_weekday, baseline)).alias("same_weekday_trips"),
        )
        .filter(F.col("total_trips").isNotNull())
        .withColumn(
            "pct_change_same_weekday",
            relative_change("total_trips", "same_weekday_trips"),
        )
        .withColumnRenamed("subject_date", "trip_date")
    )


def compute_hourly_demand_curve(trips: DataFrame) -> DataFrame:
    """Aggregate trips, active taxis and revenue for each of the 24 hours of the day."""
    hourly = materialize(
        with_trip_date(trips)
        .groupBy("trip_date", start_hour())
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("taxi_id").alias("taxis"),
            exact_sum(*REVENUE_COLUMNS).alias("revenue"),
        )
    )
    total_trips = hourly.agg(F.sum("trips")).scalar()
    date_count = hourly.agg(F.count_distinct("trip_date")).scalar()
    curve = hourly.groupBy("start_hour").agg(
        F.sum("trips").alias("trips"),
        F.sum("taxis").alias("taxis"),
        exact_sum("revenue").alias("revenue"),
    )
    hour_spine = trips.sparkSession.range(1).select(explode_hours().alias("start_hour"))
    return (
        hour_spine.join(curve, "start_hour", "left")
        .fillna(0)
        .select(
            "start_hour",
            "trips",
            "revenue",
            ratio("trips", total_trips).alias("trip_share"),
            ratio("trips", date_count).alias("avg_daily_trips"),
            ratio("taxis", date_count).alias("avg_daily_taxis"),
            ratio("revenue", "trips").alias("revenue_per_trip"),
        )
    )


def _count_taxis_on_shift(sessions: DataFrame, last_date: date | None) -> DataFrame:
    """Count the taxis with a session overlapping each hour of each date up to `last_date`.

    A session's hours on each date are encoded as a bitmask. A bitwise OR counts each taxi once even if its
    sessions overlap, and shuffles one row per taxi-day instead of one per hour.
    """
    intervals = sessions.select(
        "taxi_id",
        F.col(SESSION_START).alias("since"),
        F.greatest(SESSION_START, "session_end_timestamp").alias("until"),
    )
    dates = F.sequence(
        date_of("since"), F.least(date_of("until"), date_literal(last_date))
    )
    hour_bitmask = F.expr(
        "shiftleft(2, IF(trip_date = date(until), hour(until), 23))"
        " - shiftleft(1, IF(trip_date = date(since), hour(since), 0))"
    )
    return (
        intervals.withColumn("trip_date", F.explode(dates))
        .groupBy("taxi_id", "trip_date")
        .agg(F.bit_or(hour_bitmask).alias("hour_bits"))
        .withColumn("start_hour", explode_hours())
        .groupBy("trip_date", "start_hour")
        .agg(F.sum(F.getbit("hour_bits", "start_hour")).alias("taxis_on_shift"))
    )


def hourly_supply_and_demand(raw: DataFrame) -> DataFrame:
    """Count trips started and taxis on shift for every hour from the first staged trip to the last."""
    join_keys = ["trip_date", "start_hour"]
    count_columns = ("trips", "taxis_with_trips", "taxis_on_shift")
    sequence = build_trip_sequence(raw)
    demand = sequence.trips.groupBy("trip_date", start_hour()).agg(
        F.count("*").alias("trips"),
        F.count_distinct("taxi_id").alias("taxis_with_trips"),
    )
    supply = _count_taxis_on_shift(
        sessionize_trips(sequence), get_latest_trip_date(raw)
    )
    # Materialize demand and supply in one query plan so they share the trip scan and shuffle.
    hourly = materialize(demand.join(supply, join_keys, "full"))

    hour_start = timestamp_at(F.col("trip_date"), F.col("start_hour"))
    first_hour, last_hour = (
        hourly.filter("trips > 0").agg(agg_fn(hour_start)).scalar()
        for agg_fn in (F.min, F.max)
    )
    return (
        build_date_spine(hourly, "trip_date")
        .withColumn("start_hour", explode_hours())
        .join(hourly, join_keys, "left")
        .select(
            hour_start.alias("hour_start"),
            *(zero_if_null(name).alias(name) for name in count_columns),
        )
        .filter(F.col("hour_start").between(first_hour, last_hour))
        .withColumn("trips_per_taxi", ratio("trips", "taxis_on_shift"))
    )


def run_fleet_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet totals and ratios as a gap-filled daily time series."""
    return fleet_daily_activity(
        read_fleet_days(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_weekday_weekend_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday demand by month."""
    return compare_weekday_weekend_demand(read_fleet_days(spark, data_dir))


def run_unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day against the preceding four weeks to detect demand spikes and drops."""
    return score_demand_anomalies(read_fleet_days(spark, data_dir))


def run_hourly_demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, active taxis and revenue by hour of day."""
    return compute_hourly_demand_curve(
        build_trip_sequence(read_trips(spark, data_dir)).trips
    )


def run_hourly_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taxis on shift with trips started in each hour to identify oversupply and shortages."""
    return hourly_supply_and_demand(read_trips(spark, data_dir))
