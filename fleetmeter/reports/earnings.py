"""Earnings reports: top earners, the factors behind their earnings, and rank changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import round_for_ranking, exact_sum, ratio
from fleetmeter.models.daily import read_taxi_days, taxi_days
from fleetmeter.models.earners import (
    TOP_RANKS,
    filter_top_ranked_earners,
    period_earnings,
    rank_earnings,
    read_top_ranked_earners,
    read_top_earners,
)
from fleetmeter.models.staging import (
    EARNINGS_COLUMNS,
    get_latest_trips,
    stage_by_fingerprint,
)
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import (
    ROLLING_MONTHS,
    Period,
    expand_month_end_periods,
)
from fleetmeter.operators.ranking import (
    dense_rank,
    share_below,
    share_up_to,
    with_ranks,
)
from fleetmeter.sources.schemas import DROPOFF_AREA, PICKUP_AREA, START
from fleetmeter.sources.tables import read_trips

UPPER_QUARTILE = 0.75


def top_tip_earners(earners: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Return earners with a tip rank of at most `ranks`, including ties, with their supporting metrics."""
    return earners.filter(F.col("rank_by_total_tips") <= ranks).select(
        "period_start_date",
        "period_end_date",
        "taxi_id",
        "rank_by_total_tips",
        "total_tips",
        "total_trips",
        "active_days",
        "tips_per_trip",
        "tips_pct_of_fare",
        "tips_per_active_day",
    )


def compute_tip_lead_breakdown(earners: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Decompose the ratio of each top tip earner's tips to the fleet average into three multiplicative factors.

    The factors are active days, trips per day and tips per trip relative to the fleet; `main_factor` names the largest.
    """
    fleet_averages = [
        F.avg(name).alias(name) for name in ("active_days", "total_trips", "total_tips")
    ]
    factors = {
        "days": "active_days / fleet.active_days",
        "trips_per_day": "total_trips / active_days / (fleet.total_trips / fleet.active_days)",
        "tips_per_trip": "try_divide(tips_per_trip, fleet.total_tips / fleet.total_trips)",
    }
    max_factor = F.greatest(*(f"{name}_factor" for name in factors))
    return (
        earners.filter(F.col("rank_by_total_tips") <= ranks)
        .withColumn("fleet", earners.agg(F.struct(*fleet_averages)).scalar())
        .selectExpr(
            "taxi_id",
            "rank_by_total_tips",
            "total_tips",
            "try_divide(total_tips, fleet.total_tips) AS tips_vs_fleet",
            *(f"{factor} AS {name}_factor" for name, factor in factors.items()),
        )
        .withColumn(
            "main_factor",
            F.coalesce(
                *(
                    F.when(F.col(f"{name}_factor") == max_factor, name)
                    for name in factors
                )
            ),
        )
    )


def efficient_earners(earners: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Segment the top earners into efficient, volume and other, using their upper quartiles as thresholds.

    Efficient taxis have high earnings per trip without a high trip count; volume taxis are the opposite.
    """
    top_ranked = earners.filter(F.col("rank_by_total_driver_earnings") <= ranks).select(
        "taxi_id",
        "total_driver_earnings",
        "driver_earnings_per_trip",
        "total_trips",
        "rank_by_total_driver_earnings",
    )
    earnings_per_trip = round_for_ranking("driver_earnings_per_trip")
    rank_specs = {
        "rank_by_earnings_per_trip": dense_rank(earnings_per_trip),
        "earning_no_more": share_up_to(earnings_per_trip),
        "driving_less": share_below(F.col("total_trips")),
    }
    # A value reaches the quartile if enough rows are at or below it, and exceeds it if enough are strictly below.
    is_high_yield, is_high_volume = (
        F.col(share) >= UPPER_QUARTILE for share in ("earning_no_more", "driving_less")
    )
    segment = F.when(is_high_yield & ~is_high_volume, "efficient").when(
        is_high_volume & ~is_high_yield, "volume"
    )
    return with_ranks(top_ranked, rank_specs).select(
        *top_ranked.columns,
        "rank_by_earnings_per_trip",
        segment.otherwise("other").alias("segment"),
    )


def find_efficient_taxis(recent_trips: DataFrame, period: Period) -> DataFrame:
    """Return the `taxi_id` of each efficient earner, computed from the period's raw trips."""
    top_ranked = filter_top_ranked_earners(
        period_earnings(taxi_days(recent_trips), period), "total_driver_earnings"
    )
    return (
        efficient_earners(top_ranked).filter("segment = 'efficient'").select("taxi_id")
    )


def flag_efficient_trips(raw: DataFrame) -> DataFrame:
    """Return staged trips for the latest months, with `is_efficient` flagging trips by efficient earners."""
    recent_trips, period = get_latest_trips(raw)
    efficient_taxis = prepare_lookup(
        find_efficient_taxis(recent_trips, period).withColumn(
            "is_efficient", F.lit(True)
        )
    )
    return (
        stage_by_fingerprint(recent_trips)
        .join(efficient_taxis, "taxi_id", "left")
        .fillna({"is_efficient": False})
    )


def compute_efficient_earner_patterns(flagged_trips: DataFrame) -> DataFrame:
    """Compare efficient earners with all other taxis by pickup area, dropoff area and start hour."""
    unpivot_expr = (
        f"stack(3, 'pickup_area', {PICKUP_AREA}, 'dropoff_area', {DROPOFF_AREA}, 'start_hour', bigint(hour({START})))"
        " AS (dimension, value)"
    )
    groups = {"efficient": "is_efficient", "other": "NOT is_efficient"}
    totals = (
        flagged_trips.selectExpr("is_efficient", *EARNINGS_COLUMNS, unpivot_expr)
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            *(
                F.count_if(F.expr(predicate)).alias(f"{group}_trips")
                for group, predicate in groups.items()
            ),
            *(
                exact_sum(*EARNINGS_COLUMNS, where=predicate).alias(f"{group}_earnings")
                for group, predicate in groups.items()
            ),
        )
    )
    window = Window.partitionBy("dimension")
    shares = {
        f"{group}_share": ratio(f"{group}_trips", F.sum(f"{group}_trips").over(window))
        for group in groups
    }
    return totals.withColumns(shares).select(
        "dimension",
        "value",
        *(f"{group}_trips" for group in groups),
        *shares,
        ratio(*shares).alias("lift"),
        *(
            ratio(f"{group}_earnings", f"{group}_trips").alias(
                f"{group}_earnings_per_trip"
            )
            for group in groups
        ),
    )


def compute_monthly_earner_ranks(
    daily: DataFrame, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Compute rolling tip and revenue ranks as of each month end, with each taxi's tip rank in the previous period."""
    daily_totals = materialize(
        daily.select(
            "taxi_id", "trip_date", "total_trips", "total_tips", "total_revenue"
        )
    )
    period_totals = (
        expand_month_end_periods(daily_totals, "trip_date", months)
        .groupBy("period_no", "period_start_date", "period_end_date", "taxi_id")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            exact_sum("total_tips").alias("total_tips"),
            exact_sum("total_revenue").alias("total_revenue"),
        )
    )
    window = Window.partitionBy("taxi_id").orderBy("period_no")
    has_previous_period = F.lag("period_no").over(window) == F.col("period_no") - 1
    return (
        rank_earnings(
            period_totals, "total_tips", "total_revenue", within=("period_no",)
        )
        .withColumn(
            "previous_tip_rank",
            F.when(has_previous_period, F.lag("rank_by_total_tips").over(window)),
        )
        .drop("period_no")
    )


def run_top_tip_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taxis in the top 100 tip ranks over the latest three months for the dashboard."""
    return top_tip_earners(read_top_ranked_earners(spark, data_dir, "total_tips"))


def run_tip_lead_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each top tip earner's lead to active days, trips per day or tips per trip."""
    return compute_tip_lead_breakdown(read_top_earners(spark, data_dir, "total_tips"))


def run_efficient_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the top 100 earners by earnings per trip and trip volume."""
    return efficient_earners(
        read_top_ranked_earners(spark, data_dir, "total_driver_earnings")
    )


def run_efficient_earner_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which areas and hours efficient earners favour compared with the rest of the fleet."""
    return compute_efficient_earner_patterns(
        flag_efficient_trips(read_trips(spark, data_dir))
    )


def run_monthly_earner_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling three-month earner ranking at each month end to track rank changes per taxi."""
    return compute_monthly_earner_ranks(read_taxi_days(spark, data_dir))
