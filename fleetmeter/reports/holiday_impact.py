"""Holiday impact reports by holiday, area, trip length and taxi, plus baseline coverage and supply planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_literal, is_weekend
from fleetmeter.functions.numbers import (
    round_for_ranking,
    exact_sum,
    zero_if_null,
    ratio,
    relative_change,
)
from fleetmeter.models.daily import (
    TAXI_DAY_KEY,
    daily_metrics,
    holiday_calendar,
    read_taxi_days,
    with_holidays,
)
from fleetmeter.models.holidays import (
    BASELINE_DAYS,
    expand_holiday_windows,
    compare_holidays_to_baseline,
    holiday_activities,
    baseline_value,
    target_date_value,
    read_fleet_days,
)
from fleetmeter.models.staging import (
    REVENUE_COLUMNS,
    clean_trips,
    read_staged_trips,
    trip_date,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import get_latest_date
from fleetmeter.sources.federal_holidays import build_federal_holidays
from fleetmeter.sources.schemas import PICKUP_AREA
from fleetmeter.sources.tables import read_table, read_trips

# Trips under SHORT_TRIP_MILES are short; trips of at least LONG_TRIP_MILES are long.
SHORT_TRIP_MILES = 2
LONG_TRIP_MILES = 10
DISTANCE_BANDS = ["unknown", "short", "medium", "long"]


def holiday_impact_summary(activities: DataFrame) -> DataFrame:
    """Summarize each holiday's average impact across years in the holiday mart, and its worst date by trip change."""
    change = F.col("pct_change_trips")
    sort_key = F.when(
        change.isNotNull(), F.struct(round_for_ranking(change), "trip_date")
    )
    metrics = ("trips", "active_taxi_count", "driver_earnings", "revenue")
    return activities.groupBy("holiday_name").agg(
        F.count("*").alias("occurrences"),
        F.count(change).alias("compared"),
        F.count_if(change < 0).alias("declines"),
        *(
            F.avg(f"pct_change_{metric}").alias(f"avg_pct_change_{metric}")
            for metric in metrics
        ),
        F.min_by("trip_date", sort_key).alias("worst_date"),
    )


def compute_holiday_baseline_coverage(
    trips: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Report whether each holiday in the trip date range has trips, and count its 28 lookback days by type."""
    dates = materialize(
        trips.select(trip_date()).distinct().withColumn("has_trips", F.lit(True))
    )
    first_date, last_date = (
        dates.agg(agg_fn("trip_date")).scalar() for agg_fn in (F.min, F.max)
    )
    lookback = (
        holiday_calendar(holidays)
        .filter(F.col("holiday_date").between(first_date, last_date))
        .withColumnRenamed("holiday_name", "name")
        .withColumn(
            "trip_date",
            F.explode(
                F.sequence(F.date_sub("holiday_date", BASELINE_DAYS), "holiday_date")
            ),
        )
    )
    is_target_date = F.col("trip_date") == F.col("holiday_date")
    is_regular_day = F.col("is_holiday") == 0
    has_trips = F.col("has_trips").isNotNull()
    return (
        with_holidays(lookback, holidays)
        .join(dates, "trip_date", "left")
        .groupBy("holiday_date", F.col("name").alias("holiday_name"))
        .agg(
            F.bool_or(is_target_date & has_trips).alias("has_trips"),
            F.count_if(is_regular_day & has_trips).alias("baseline_days"),
            F.count_if(~is_regular_day & ~is_target_date).alias("other_holidays"),
            F.count_if(is_regular_day & ~has_trips).alias("days_without_trips"),
            F.count_if(is_regular_day & has_trips & is_weekend("trip_date")).alias(
                "baseline_weekend_days"
            ),
        )
    )


def _holiday_and_baseline_per_trip(amount: str) -> list[Column]:
    """Return aggregate expressions for `amount` per trip on the holiday and across its pooled baseline days."""
    baseline_amount = exact_sum(amount, where="days_back > 0")
    return [
        ratio(target_date_value(amount), target_date_value("trips")).alias(
            f"{amount}_per_trip"
        ),
        ratio(baseline_amount, F.sum(baseline_value("trips"))).alias(
            f"baseline_{amount}_per_trip"
        ),
    ]


def compute_holiday_area_impact(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each pickup area's trips on each holiday with its mean over the fleet's baseline days."""
    area_daily = trips.groupBy(trip_date(), PICKUP_AREA).agg(
        F.count("*").alias("trips"), exact_sum(*REVENUE_COLUMNS).alias("revenue")
    )
    holiday_trips = zero_if_null(target_date_value("trips"))
    baseline_daily_trips = ratio(
        zero_if_null(F.sum(baseline_value("trips"))), F.max("baseline_days")
    )
    return (
        expand_holiday_windows(area_daily, holidays)
        .filter(F.col(PICKUP_AREA).isNotNull())
        .groupBy("holiday_date", PICKUP_AREA)
        .agg(
            holiday_trips.alias("trips"),
            baseline_daily_trips.alias("baseline_daily_trips"),
            relative_change(holiday_trips, baseline_daily_trips).alias(
                "pct_change_trips"
            ),
            *_holiday_and_baseline_per_trip("revenue"),
        )
    )


def compare_holiday_trip_lengths(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare trip shares and fares by distance band between each holiday and its baseline, including empty bands."""
    unknown, short, medium, long = DISTANCE_BANDS
    miles = F.col("trip_miles")
    band = (
        F.when(miles >= LONG_TRIP_MILES, long)
        .when(miles >= SHORT_TRIP_MILES, medium)
        .when(miles > 0, short)
    )
    in_band = F.col("band") == F.col("distance_band")
    band_daily = (
        trips.groupBy(trip_date(), band.otherwise(unknown).alias("band"))
        .agg(F.count("*").alias("trips"), exact_sum("fare").alias("fare"))
        .withColumn("distance_band", F.explode(F.lit(DISTANCE_BANDS)))
        .withColumns({name: F.when(in_band, F.col(name)) for name in ("trips", "fare")})
    )
    window = Window.partitionBy("holiday_date")
    return (
        expand_holiday_windows(band_daily, holidays)
        .groupBy("holiday_date", "distance_band")
        .agg(
            zero_if_null(target_date_value("trips")).alias("trips"),
            zero_if_null(F.sum(baseline_value("trips"))).alias("baseline_trips"),
            *_holiday_and_baseline_per_trip("fare"),
        )
        .select(
            "holiday_date",
            "distance_band",
            "trips",
            "baseline_trips",
            ratio("trips", F.sum("trips").over(window)).alias("share"),
            ratio("baseline_trips", F.sum("baseline_trips").over(window)).alias(
                "baseline_share"
            ),
            "fare_per_trip",
            "baseline_fare_per_trip",
        )
    )


def compare_holiday_taxi_earnings(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each taxi's holiday earnings with its mean per active baseline day, keeping taxis idle on the holiday."""
    earnings = "total_driver_earnings"
    active_days = F.count(baseline_value(earnings))
    return (
        expand_holiday_windows(daily.select(*TAXI_DAY_KEY, earnings), holidays)
        .groupBy("holiday_date", "taxi_id")
        .agg(
            target_date_value(earnings).isNotNull().alias("worked"),
            target_date_value(earnings).alias("holiday_earnings"),
            active_days.alias("baseline_active_days"),
            ratio(exact_sum(earnings, where="days_back > 0"), active_days).alias(
                "baseline_daily_earnings"
            ),
        )
        .withColumn(
            "pct_change_earnings",
            relative_change("holiday_earnings", "baseline_daily_earnings"),
        )
    )


def build_holiday_supply_plan(fleet_daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forecast trips and taxis for each upcoming holiday by scaling the latest four-week mean by its past impact."""
    fleet_daily = materialize(fleet_daily)
    as_of_date = date_literal(get_latest_date(fleet_daily, "trip_date"))
    baseline = fleet_daily.filter(
        (F.col("trip_date") > F.date_sub(as_of_date, BASELINE_DAYS))
        & (F.col("is_holiday") == 0)
    )
    historical_impact = holiday_impact_summary(
        compare_holidays_to_baseline(fleet_daily)
    )
    return (
        holiday_calendar(holidays)
        .filter(F.col("holiday_date") > as_of_date)
        .join(historical_impact, "holiday_name", "left")
        .withColumns(
            {
                "recent_daily_trips": baseline.agg(F.avg("total_trips")).scalar(),
                "recent_daily_taxis": baseline.agg(F.avg("active_taxi_count")).scalar(),
            }
        )
        .select(
            "holiday_date",
            "holiday_name",
            zero_if_null("compared").alias("past_occurrences"),
            "recent_daily_trips",
            "recent_daily_taxis",
            (F.col("recent_daily_trips") * (1 + F.col("avg_pct_change_trips"))).alias(
                "expected_trips"
            ),
            (
                F.col("recent_daily_taxis")
                * (1 + F.col("avg_pct_change_active_taxi_count"))
            ).alias("expected_taxis"),
        )
    )


def run_holiday_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each holiday's average impact on trips, active taxis, earnings and revenue for the dashboard."""
    return holiday_impact_summary(
        compare_holidays_to_baseline(read_fleet_days(spark, data_dir))
    )


def run_holiday_baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days contribute to each holiday's baseline and which holidays have no trips."""
    return compute_holiday_baseline_coverage(
        clean_trips(read_trips(spark, data_dir)),
        read_table(spark, data_dir, "holidays"),
    )


def run_holiday_area_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holiday's impact on demand by pickup area to guide repositioning."""
    return compute_holiday_area_impact(
        read_staged_trips(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_holiday_trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether holiday trips are shorter and cheaper than trips in the preceding weeks."""
    return compare_holiday_trip_lengths(
        read_staged_trips(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_holiday_taxi_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxi's holiday earnings with its own daily baseline to plan incentives."""
    return compare_holiday_taxi_earnings(
        read_taxi_days(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_holiday_supply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast trips and taxis for each upcoming holiday from recent activity and its historical impact."""
    return build_holiday_supply_plan(
        read_fleet_days(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def run_federal_holiday_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each US federal holiday with the preceding four weeks, without requiring a holiday calendar table."""
    raw = read_trips(spark, data_dir)
    return holiday_activities(daily_metrics(raw, build_federal_holidays(spark, raw)))
