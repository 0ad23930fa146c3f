"""Payment reports: payment type mix and tipping patterns by pickup area and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import month_of
from fleetmeter.functions.numbers import round_for_ranking, exact_sum, ratio
from fleetmeter.models.staging import (
    REVENUE_COLUMNS,
    read_staged_trips,
    is_tip_recording_payment,
    start_hour,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.ranking import compute_medians
from fleetmeter.sources.schemas import PICKUP_AREA, START


def compute_payment_type_mix(trips: DataFrame) -> DataFrame:
    """Compute monthly trip share, revenue share and tip metrics per payment type. Missing types become UNKNOWN."""
    payment_type = F.when(
        F.col("payment_type") != "", F.upper("payment_type")
    ).otherwise("UNKNOWN")
    month_window = Window.partitionBy("month")
    return (
        trips.groupBy(
            month_of(START).alias("month"), payment_type.alias("payment_type")
        )
        .agg(
            F.count("*").alias("trips"),
            exact_sum(*REVENUE_COLUMNS).alias("revenue"),
            F.count_if(F.col("tips") > 0).alias("tipped_trips"),
            ratio(exact_sum("tips"), exact_sum("fare")).alias("tips_pct_of_fare"),
        )
        .select(
            "month",
            "payment_type",
            "trips",
            "revenue",
            ratio("trips", F.sum("trips").over(month_window)).alias("trip_share"),
            ratio("revenue", F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
            ratio("tipped_trips", "trips").alias("tipped_share"),
            "tips_pct_of_fare",
        )
    )


def compute_tip_patterns(trips: DataFrame) -> DataFrame:
    """Compute tip metrics and the exact median tip rate per pickup area and hour, for payments that record tips."""
    group_keys = [PICKUP_AREA, "start_hour"]
    tip_rate_histogram = materialize(
        trips.filter(
            is_tip_recording_payment()
            & (F.col("fare") > 0)
            & F.col(PICKUP_AREA).isNotNull()
        )
        .groupBy(PICKUP_AREA, start_hour(), ratio("tips", "fare").alias("value"))
        .agg(
            F.count("*").alias("value_rows"),
            exact_sum("tips").alias("tips"),
            exact_sum("fare").alias("fare"),
        )
    )
    trip_count = F.sum("value_rows")
    rank_window = Window.partitionBy("start_hour").orderBy(
        round_for_ranking("tips_per_trip").desc()
    )
    return (
        tip_rate_histogram.groupBy(*group_keys)
        .agg(
            trip_count.alias("trips"),
            ratio(F.expr("sum(IF(value > 0, value_rows, 0))"), trip_count).alias(
                "tipped_share"
            ),
            ratio(exact_sum("tips"), trip_count).alias("tips_per_trip"),
            ratio(exact_sum("tips"), exact_sum("fare")).alias("tips_pct_of_fare"),
        )
        .join(
            compute_medians(tip_rate_histogram, group_keys, "median_tip_rate").drop(
                "group_rows"
            ),
            group_keys,
        )
        .withColumn("rank_in_hour", F.dense_rank().over(rank_window).cast("long"))
    )


def run_payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment type's monthly trip share, revenue share and tip metrics."""
    return compute_payment_type_mix(read_staged_trips(spark, data_dir))


def run_tip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pickup areas and hours have the highest tips, using only payments that record tips."""
    return compute_tip_patterns(
        read_staged_trips(spark, data_dir, where=is_tip_recording_payment())
    )
