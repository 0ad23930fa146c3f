"""Demand forecasts for a holdout of the latest dates, trained only on earlier dates and reported with actuals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import timestamp_at, date_literal, is_weekend
from fleetmeter.functions.numbers import zero_if_null, ratio
from fleetmeter.learning.calendar_effects import calendar_terms, fit_calendar_effects
from fleetmeter.models.daily import with_holidays
from fleetmeter.models.holidays import read_fleet_days
from fleetmeter.models.staging import read_staged_trips, start_hour, trip_date
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import (
    build_date_spine,
    explode_hours,
    get_latest_date,
)
from fleetmeter.sources.schemas import PICKUP_AREA
from fleetmeter.sources.tables import read_table

DAILY_HORIZON = 28
HOURLY_HORIZON = 7

# Half-lives, in days, of the two weighted averages that define the trend; chosen by rolling-origin backtests.
RECENT_HALF_LIFE = 14
LONG_RUN_HALF_LIFE = 90
CALENDAR_PENALTY = 0.1
# Prior strength: the pickup count at which an area-hour's own data weighs as much as the citywide hourly pattern.
PATTERN_PRIOR_TRIPS = 50


def _weighted_average(prefix: str, half_life: int) -> list[Column]:
    """Return aggregates for the exponentially weighted, calendar-adjusted level and its weighted mean day."""
    weight = F.pow(0.5, -F.col("day") / half_life)
    exposure = F.sum(weight * F.col("factor"))
    return [
        ratio(F.sum(weight * F.col("value")), exposure).alias(f"{prefix}_level"),
        ratio(F.sum(weight * F.col("factor") * F.col("day")), exposure).alias(
            f"{prefix}_day"
        ),
    ]


def forecast_series(
    daily_metrics: DataFrame, holidays: DataFrame, horizon: int
) -> DataFrame:
    """Forecast the last `horizon` dates for every column except trip_date, treating missing dates as 0.

    Returns series, trip_date, value and forecast, which is null if there is no history. The forecast is the
    recent level plus its trend, multiplied by the date's weekday and holiday factors. Unseen holidays fall
    back to the generic holiday factor.
    """
    daily_metrics = materialize(daily_metrics)
    metric_columns = [name for name in daily_metrics.columns if name != "trip_date"]
    forecast_start = F.date_sub(
        date_literal(get_latest_date(daily_metrics, "trip_date")), horizon - 1
    )
    series = materialize(
        with_holidays(
            build_date_spine(daily_metrics, "trip_date")
            .join(daily_metrics, "trip_date", "left")
            .fillna(0),
            holidays,
        )
        .unpivot(["trip_date", "holiday_name"], metric_columns, "series", "value")
        .withColumn("day", F.datediff("trip_date", forecast_start))
    )
    is_training = F.col("day") < 0
    holiday_kinds = ("holiday", "any_holiday")
    effects = fit_calendar_effects(
        series.filter(is_training & (F.col("value") > 0)),
        holiday_kinds,
        CALENDAR_PENALTY,
    )
    series_with_factors = (
        series.select("*", F.inline(calendar_terms("weekday", *holiday_kinds)))
        .join(effects, ["series", "kind", "level"], "left")
        .groupBy(*series.columns)
        .agg(F.exp(zero_if_null(F.sum("effect"))).alias("factor"))
    )
    levels = (
        series_with_factors.filter(is_training)
        .groupBy("series")
        .agg(
            *_weighted_average("recent", RECENT_HALF_LIFE),
            *_weighted_average("long_run", LONG_RUN_HALF_LIFE),
        )
    )
    span_days = F.greatest(
        F.col("recent_day") - F.col("long_run_day"), F.lit(DAILY_HORIZON)
    )
    slope = (F.col("recent_level") - F.col("long_run_level")) / span_days
    level = F.col("recent_level") + slope * (F.col("day") - F.col("recent_day"))
    forecast = F.when(level < 0, 0.0).otherwise(level) * F.col("factor")
    return (
        series_with_factors.filter(~is_training)
        .join(levels, "series", "left")
        .select("series", "trip_date", "value", forecast.alias("forecast"))
    )


def forecast_daily_demand(
    fleet_days: DataFrame, holidays: DataFrame, horizon: int = DAILY_HORIZON
) -> DataFrame:
    """Return actual and predicted fleet trips and active taxis for a holdout of the latest `horizon` dates."""
    daily_counts = fleet_days.selectExpr(
        "trip_date", "total_trips AS trips", "active_taxi_count AS taxis"
    )
    return (
        forecast_series(daily_counts, holidays, horizon)
        .groupBy("trip_date")
        .agg(
            *(
                F.max(F.when(F.col("series") == series, F.col(column))).alias(
                    f"{prefix}_{series}"
                )
                for prefix, column in (("actual", "value"), ("predicted", "forecast"))
                for series in ("trips", "taxis")
            )
        )
    )


def _estimate_area_hour_shares(history: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate the share of daily pickups in each listed area and hour, separately for weekdays and weekends.

    Each observed count is shrunk toward the area's overall share times the citywide hourly pattern, with
    stronger shrinkage for sparse area-hours.
    """
    slot_key = ["community_area", "is_weekend", "start_hour"]
    observed = (
        history.withColumn("is_weekend", is_weekend("trip_date"))
        .groupBy(*slot_key)
        .agg(F.sum("trips").alias("trips"))
    )
    grid = (
        areas.select(
            "community_area", F.explode(F.lit([False, True])).alias("is_weekend")
        )
        .withColumn("start_hour", explode_hours())
        .join(observed, slot_key, "left")
        .fillna(0)
    )

    def sum_trips_by(*columns: str) -> Column:
        return F.sum("trips").over(Window.partitionBy(*columns))

    area_share = ratio(
        sum_trips_by("community_area"), grid.agg(F.sum("trips")).scalar()
    )
    # Add-one smoothing keeps the pattern defined when the history has no weekdays or no weekend days.
    expected = (sum_trips_by("is_weekend", "start_hour") + 1) * area_share
    smoothed = (
        F.col("expected")
        * (F.col("trips") + PATTERN_PRIOR_TRIPS)
        / (F.col("expected") + PATTERN_PRIOR_TRIPS)
    )
    return (
        grid.withColumn("expected", expected)
        .withColumn("trips", smoothed)
        .select(*slot_key, ratio("trips", sum_trips_by("is_weekend")).alias("share"))
    )


def forecast_area_demand(
    trips: DataFrame,
    holidays: DataFrame,
    areas: DataFrame,
    horizon: int = HOURLY_HORIZON,
) -> DataFrame:
    """Disaggregate the citywide daily forecast into hourly pickups per listed area for the latest `horizon` dates."""
    hourly_counts = materialize(
        trips.groupBy(
            F.col(PICKUP_AREA).alias("community_area"), trip_date(), start_hour()
        )
        .agg(F.count("*").alias("trips"))
        .join(
            areas.select("community_area", F.lit(True).alias("is_listed")),
            "community_area",
            "left",
        )
    )
    # Include the forecast start date in case the trip data begins after it.
    forecast_start = hourly_counts.agg(
        F.date_sub(F.max("trip_date"), horizon - 1).alias("trip_date")
    ).dropna()
    daily_counts = (
        hourly_counts.unionByName(forecast_start, allowMissingColumns=True)
        .groupBy("trip_date")
        .agg(F.sum(F.when(F.col("is_listed"), F.col("trips"))).alias("trips"))
    )
    daily_forecast = materialize(
        forecast_series(daily_counts, holidays, horizon)
    ).withColumn("is_weekend", is_weekend("trip_date"))
    # Safe to broadcast: it holds only the `horizon` forecast dates.
    daily_forecast = F.broadcast(daily_forecast)
    history = hourly_counts.join(daily_forecast, "trip_date", "left_anti")
    return (
        _estimate_area_hour_shares(history, areas)
        .join(daily_forecast, "is_weekend")
        .join(hourly_counts, ["community_area", "trip_date", "start_hour"], "left")
        .select(
            "community_area",
            timestamp_at(F.col("trip_date"), F.col("start_hour")).alias("hour_start"),
            zero_if_null("trips").alias("actual_trips"),
            zero_if_null(F.col("forecast") * F.col("share")).alias("predicted_trips"),
        )
    )


def run_forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest four weeks of trips and active taxis from earlier data, alongside the actuals."""
    return forecast_daily_demand(
        read_fleet_days(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_forecast_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week of hourly pickups per area from earlier data, alongside the actuals."""
    holidays, areas = (
        read_table(spark, data_dir, name) for name in ("holidays", "community_areas")
    )
    return forecast_area_demand(read_staged_trips(spark, data_dir), holidays, areas)
