"""Work schedule reports. Per-taxi windows process at most one row per day, regardless of trip volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_literal, date_of, hours_to_minutes, month_of
from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio
from fleetmeter.models.daily import TAXI_DAY_KEY, read_taxi_days
from fleetmeter.models.sessions import SESSION_START, read_work_sessions, work_sessions
from fleetmeter.models.staging import clean_trips
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import Period, get_latest_date
from fleetmeter.session import run_concurrently
from fleetmeter.sources.tables import read_trips

DAYS_PER_WEEK = 7


def compute_rolling_week_hours(sessions: DataFrame) -> DataFrame:
    """Compute rolling 7-day totals of hours, long shifts and short breaks per taxi and session start date.

    Each session is attributed entirely to its start date. Null or negative durations count as 0 hours.
    """
    daily_totals = sessions.groupBy(
        "taxi_id", date_of(SESSION_START).alias("work_date")
    ).agg(
        F.sum(F.greatest(hours_to_minutes("session_duration_hours"), F.lit(0))).alias(
            "minutes"
        ),
        F.sum("is_long_shift").alias("long_shifts"),
        F.sum("is_short_break").alias("short_breaks"),
    )
    week_window = (
        Window.partitionBy("taxi_id")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    rank_window = Window.partitionBy("taxi_id").orderBy(
        F.desc("week_hours"), "work_date"
    )
    return daily_totals.select(
        "taxi_id",
        "work_date",
        (F.col("minutes") / 60).alias("day_hours"),
        (F.sum("minutes").over(week_window) / 60).alias("week_hours"),
        F.count("*").over(week_window).alias("week_days"),
        F.sum("long_shifts").over(week_window).alias("week_long_shifts"),
        F.sum("short_breaks").over(week_window).alias("week_short_breaks"),
    ).withColumn("is_peak_week", F.row_number().over(rank_window) == 1)


def find_work_streaks(taxi_days: DataFrame) -> DataFrame:
    """Find each taxi's streaks of consecutive working days, with preceding days off and a flag for ongoing streaks."""
    taxi_days = materialize(
        taxi_days.select(*TAXI_DAY_KEY, "total_trips", "total_driver_earnings")
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("trip_date")
    is_streak_start = ~F.col("days_off").eqNullSafe(0)
    return (
        taxi_days.withColumn(
            "days_off",
            F.datediff("trip_date", F.lag("trip_date").over(taxi_window)).cast("long")
            - 1,
        )
        .withColumn(
            "start_date",
            F.max(F.when(is_streak_start, F.col("trip_date"))).over(taxi_window),
        )
        .groupBy("taxi_id", "start_date")
        .agg(
            F.max("trip_date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("total_trips").alias("total_trips"),
            exact_sum("total_driver_earnings").alias("total_driver_earnings"),
            F.max(F.when(is_streak_start, F.col("days_off"))).alias("days_off_before"),
        )
        .withColumn(
            "is_current",
            F.col("end_date") == date_literal(get_latest_date(taxi_days, "trip_date")),
        )
    )


def compute_fleet_turnover(trips: DataFrame) -> DataFrame:
    """Count active taxis per month and how many of them are new, returning after a gap or seen for the last time.

    Accepts cleaned trips or daily rows. New taxis cannot be identified in the first month, nor churn in the latest.
    """
    taxi_months = materialize(
        trips.select("taxi_id", month_of("trip_date").alias("month")).distinct()
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("month")
    first_month, latest_month = map(
        date_literal, taxi_months.agg(F.min("month"), F.max("month")).first()
    )
    is_first_month = F.col("month") == first_month
    is_past_month = F.col("month") < latest_month
    return (
        taxi_months.withColumns(
            {
                "before": F.lag("month").over(taxi_window),
                "after": F.lead("month").over(taxi_window),
            }
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_taxis"),
            F.when(~is_first_month, F.count_if(F.isnull("before"))).alias("joined"),
            F.count_if(F.col("before") < F.add_months("month", -1)).alias("returned"),
            F.when(is_past_month, F.count_if(F.isnull("after"))).alias("last_seen"),
        )
        .withColumn("leaving_share", ratio("last_seen", "active_taxis"))
    )


def compute_period_sizes(
    df: DataFrame, date_column: str, lookback_months: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Return the date range, row count and taxi count of each lookback period. `df` must have a taxi_id column."""
    df = materialize(df.select("taxi_id", date_column))
    end_date = get_latest_date(df, date_column)
    periods = {months: Period.ending(end_date, months) for months in lookback_months}
    counts_by_taxi = (
        df.filter(periods[max(lookback_months)].covers(date_column))
        .groupBy("taxi_id")
        .agg(
            *(
                F.count_if(period.covers(date_column)).alias(f"rows_{months}")
                for months, period in periods.items()
            )
        )
    )
    period_stats = [
        F.struct(
            F.lit(months).alias("months_back"),
            *period.columns(),
            zero_if_null(F.sum(f"rows_{months}")).alias("row_count"),
            F.count_if(F.col(f"rows_{months}") > 0).alias("taxi_count"),
        )
        for months, period in periods.items()
    ]
    return counts_by_taxi.agg(F.array(*period_stats).alias("sizes")).select(
        F.inline("sizes")
    )


def run_rolling_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's rolling 7-day hours, long shifts and short breaks for fatigue monitoring."""
    return compute_rolling_week_hours(read_work_sessions(spark, data_dir))


def run_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's streaks of consecutive working days for schedule planning."""
    return find_work_streaks(read_taxi_days(spark, data_dir))


def run_fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning and churned taxis per month to separate changes in supply from changes in workload."""
    return compute_fleet_turnover(clean_trips(read_trips(spark, data_dir)))


def run_rolling_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges and row and taxi counts for the latest 1, 3, 6 and 12 months of both intermediate models."""
    raw_trips = read_trips(spark, data_dir)
    daily_stats, session_stats = run_concurrently(
        spark,
        lambda: compute_period_sizes(
            clean_trips(raw_trips).select(*TAXI_DAY_KEY).distinct(), "trip_date"
        ),
        lambda: compute_period_sizes(work_sessions(raw_trips), SESSION_START),
    )
    return daily_stats.select(F.lit("daily_metrics").alias("model"), "*").unionByName(
        session_stats.withColumn("model", F.lit("work_sessions"))
    )
