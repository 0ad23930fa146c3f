"""The holiday mart: fleet activity on each holiday compared with the preceding four weeks.

A date's *baseline days* are the non-holiday dates with trips in the preceding 28 days. The lookback window
is never extended to compensate for excluded dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import SECONDS_PER_HOUR
from fleetmeter.functions.numbers import exact_sum, ratio, relative_change
from fleetmeter.models.daily import read_daily_metrics, with_holidays
from fleetmeter.operators.lineage import materialize

BASELINE_DAYS = 28

_COMPARED_METRICS = (
    "active_taxi_count",
    "total_trips",
    "total_driver_earnings",
    "total_revenue",
    "total_miles",
    "total_trip_hours",
    "driver_earnings_per_trip",
    "revenue_per_trip",
    "trips_per_taxi",
)


def fleet_days(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate per-taxi daily metrics into fleet-wide totals and ratios for each date."""
    return (
        daily_metrics.groupBy("trip_date", "is_holiday", "holiday_name")
        .agg(
            F.count("*").alias("active_taxi_count"),
            F.sum("total_trips").alias("total_trips"),
            *(
                exact_sum(name).alias(name)
                for name in ("total_revenue", "total_driver_earnings", "total_miles")
            ),
            (F.sum("total_seconds") / SECONDS_PER_HOUR).alias("total_trip_hours"),
        )
        .withColumns(
            {
                "revenue_per_trip": ratio("total_revenue", "total_trips"),
                "driver_earnings_per_trip": ratio(
                    "total_driver_earnings", "total_trips"
                ),
                "hours_per_trip": ratio("total_trip_hours", "total_trips"),
                "trips_per_taxi": ratio("total_trips", "active_taxi_count"),
            }
        )
    )


def explode_baseline_dates(
    df: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Explode each row to its own date and, for non-holidays, to every date whose baseline includes it.

    Adds subject_date and days_back (0 for the row's own date). Grouping by subject_date then compares a
    date with its baseline without a range join or an unpartitioned window.
    """
    max_days_back = F.when(F.col("is_holiday") == 1, 0).otherwise(baseline_days)
    return df.withColumn(
        "days_back", F.explode(F.sequence(F.lit(0), max_days_back))
    ).withColumn("subject_date", F.date_add("trip_date", "days_back"))


def expand_holiday_windows(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Join each row to every holiday that falls on its trip_date or has that date as a baseline day.

    Adds holiday_date, days_back and baseline_days (the holiday's baseline day count). Dates with trips are
    derived from `df`, which must cover the whole fleet. The broadcast table has at most 29 rows per holiday.
    """
    df = materialize(df)
    subject_date_window = Window.partitionBy("subject_date")
    holiday_lookup = (
        explode_baseline_dates(
            with_holidays(df.select("trip_date").distinct(), holidays)
        )
        .withColumns(
            {
                "is_holiday": F.max("is_holiday").over(subject_date_window),
                "baseline_days": F.count(baseline_value("trip_date")).over(
                    subject_date_window
                ),
            }
        )
        .filter(F.col("is_holiday") == 1)
        .select(
            F.col("subject_date").alias("holiday_date"),
            "trip_date",
            "days_back",
            "baseline_days",
        )
    )
    return df.join(F.broadcast(holiday_lookup), "trip_date")


def target_date_value(column: str) -> Column:
    """Aggregate exploded rows to the column's value on the subject date, or null if that date has no row."""
    return F.expr(f"max({column}) FILTER (WHERE days_back = 0)")


def baseline_value(column: str) -> Column:
    """Return the column's value for exploded baseline rows, and null for the subject date's own row."""
    return F.expr(f"IF(days_back > 0, {column}, NULL)")


def compare_holidays_to_baseline(
    fleet_metrics: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return one row per holiday in the daily fleet metrics: nine metrics, their baseline means and relative changes."""
    short_names = {
        metric: metric.removeprefix("total_") for metric in _COMPARED_METRICS
    }
    baseline_columns = {
        metric: f"baseline_4w_avg_daily_{name}" for metric, name in short_names.items()
    }
    return (
        explode_baseline_dates(fleet_metrics, baseline_days)
        .groupBy("subject_date")
        .agg(
            *(
                target_date_value(name).alias(name)
                for name in ("holiday_name", *_COMPARED_METRICS)
            ),
            *(
                F.avg(baseline_value(metric)).alias(baseline)
                for metric, baseline in baseline_columns.items()
            ),
        )
        .filter(F.col("holiday_name").isNotNull())
        .select(
            F.col("subject_date").alias("trip_date"),
            "holiday_name",
            F.date_sub("subject_date", baseline_days).alias("baseline_period_start"),
            F.date_sub("subject_date", 1).alias("baseline_period_end"),
            *_COMPARED_METRICS,
            *baseline_columns.values(),
            *(
                relative_change(metric, baseline).alias(
                    f"pct_change_{short_names[metric]}"
                )
                for metric, baseline in baseline_columns.items()
            ),
        )
    )


def holiday_activities(
    daily_metrics: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return one row per holiday with trips in the daily metrics, ordered by date."""
    return compare_holidays_to_baseline(
        fleet_days(daily_metrics), baseline_days
    ).orderBy("trip_date")


def read_fleet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `fleet_days` from the trips and holidays in `data_dir`."""
    return fleet_days(read_daily_metrics(spark, data_dir))
