"""Overwork reports: rankings, monthly trends, correlation with revenue and threshold sensitivity."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_of
from fleetmeter.functions.numbers import round_for_ranking, zero_if_null, ratio
from fleetmeter.models.earners import TOP_RANKS, latest_earnings, read_top_earners
from fleetmeter.models.overworkers import (
    HOURS_PERCENTILE,
    hours_percentile,
    is_overworker,
    rank_overworkers,
    read_top_overworkers,
    read_workloads,
    aggregate_workloads,
)
from fleetmeter.models.sessions import (
    SESSION_START,
    DEFAULT_SHIFT_RULES,
    ShiftRules,
    sessionize_trips,
    read_work_sessions,
    build_trip_sequence,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import ROLLING_MONTHS, expand_month_end_periods
from fleetmeter.operators.ranking import mean_rank, with_ranks
from fleetmeter.session import run_concurrently
from fleetmeter.sources.tables import create_literal_df, read_trips

OVERWORK_INDICATORS = ("total_working_hours", "long_shift_pct", "short_break_pct")


def leading_overworkers(overworkers: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Return hour, shift and break metrics for overworkers in the top `ranks` ranks, including ties."""
    return overworkers.filter(F.col("overworker_rank") <= ranks).select(
        "period_start_date",
        "period_end_date",
        "taxi_id",
        "overworker_rank",
        "overworker_score",
        *OVERWORK_INDICATORS,
        "avg_break_hours",
        "trips_per_session",
        "working_hours_per_session",
    )


def taxi_workload(workloads: DataFrame) -> DataFrame:
    """Return each taxi's workload metrics with its working-hours percentile and overworker flag."""
    return with_ranks(workloads, hours_percentile()).select(
        "taxi_id",
        "total_sessions",
        "total_working_hours",
        "working_hours_per_session",
        "long_shift_pct",
        "short_break_pct",
        HOURS_PERCENTILE,
        is_overworker().alias("is_overworker"),
    )


def overworker_revenue_overlap(
    overworkers: DataFrame, earners: DataFrame, ranks: int = TOP_RANKS
) -> DataFrame:
    """Join the top overworkers to their revenue rank and count how many are in the revenue top 10 and top 100."""
    rank_cutoffs = (10, 100)
    joined = materialize(
        leading_overworkers(overworkers, ranks)
        .select("taxi_id", "overworker_rank", "total_working_hours")
        .join(
            earners.select("taxi_id", "total_revenue", "rank_by_total_revenue"),
            "taxi_id",
            "left",
        )
        .withColumns(
            {
                f"in_revenue_top_{n}": F.expr(f"(rank_by_total_revenue <= {n}) IS TRUE")
                for n in rank_cutoffs
            }
        )
    )
    return joined.withColumns(
        {
            f"overlap_top_{n}": joined.agg(F.count_if(f"in_revenue_top_{n}")).scalar()
            for n in rank_cutoffs
        }
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null if either column is constant, where Spark's corr() would raise in ANSI mode."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def compute_overwork_revenue_correlation(
    workloads: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Compute fleet-wide Pearson and Spearman correlations between each overwork indicator and revenue."""
    observations = (
        workloads.join(earnings.select("taxi_id", "total_revenue"), "taxi_id")
        .unpivot(
            ["taxi_id", "total_revenue"],
            list(OVERWORK_INDICATORS),
            "indicator",
            "level",
        )
        .filter(F.col("level").isNotNull())
    )
    ranks = {
        "level_rank": mean_rank(round_for_ranking("level")),
        "revenue_rank": mean_rank(round_for_ranking("total_revenue")),
    }
    correlations = (
        with_ranks(observations, ranks, ["indicator"])
        .groupBy("indicator")
        .agg(
            F.count("*").alias("taxis"),
            _safe_correlation("level", "total_revenue").alias("pearson"),
            _safe_correlation(*ranks).alias("spearman"),
        )
    )
    indicators = create_literal_df(
        workloads.sparkSession, zip(OVERWORK_INDICATORS), "indicator string"
    )
    return indicators.join(correlations, "indicator", "left").fillna({"taxis": 0})


def compute_monthly_overworker_ranks(
    sessions: DataFrame, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Rank overworkers as of each month end, with a running count of each taxi's appearances in the ranking."""
    period_sessions = expand_month_end_periods(
        materialize(sessions.drop("session_id")), SESSION_START, months
    )
    period_keys = ["period_start_date", "period_end_date"]
    times_listed = F.row_number().over(
        Window.partitionBy("taxi_id").orderBy("period_end_date")
    )
    return rank_overworkers(
        aggregate_workloads(period_sessions, period_keys), ["period_end_date"]
    ).select(
        *period_keys,
        "taxi_id",
        *OVERWORK_INDICATORS,
        "overworker_score",
        "overworker_rank",
        times_listed.cast("long").alias("times_listed"),
    )


def compute_session_threshold_sensitivity(
    raw_trips: DataFrame,
    gap_hours: Sequence[int] = (3, 4),
    long_shift_hours: Sequence[int] = (9, 12),
) -> DataFrame:
    """Count sessions, overworkers and overlap with the default top 100 for each pair of thresholds.

    The default gap and long-shift thresholds are always included in the comparison.
    """
    gap_thresholds = sorted({*gap_hours, DEFAULT_SHIFT_RULES.gap_hours})
    long_shift_thresholds = sorted(
        {*long_shift_hours, DEFAULT_SHIFT_RULES.long_shift_hours}
    )
    grid_keys = ["gap_hours", "long_shift_hours"]

    # The branches only diverge after the trips are shuffled into slices, so Spark reuses that shuffle.
    trips = build_trip_sequence(raw_trips)
    sessions_by_gap = [
        sessionize_trips(trips, ShiftRules(gap_hours=gap)).withColumn(
            "gap_hours", F.lit(gap)
        )
        for gap in gap_thresholds
    ]
    sessions = (
        materialize(reduce(DataFrame.unionByName, sessions_by_gap).drop("session_id"))
        .withColumn("long_shift_hours", F.explode(F.lit(long_shift_thresholds)))
        .withColumn(
            "is_long_shift",
            F.expr("IF(session_duration_hours > long_shift_hours, 1, 0)"),
        )
    )
    session_stats = sessions.groupBy(*grid_keys).agg(
        F.count("*").alias("sessions"),
        F.sum("is_long_shift").alias("long_shifts"),
        F.sum("is_short_break").alias("short_breaks"),
        F.add_months(F.max(date_of(SESSION_START)), -ROLLING_MONTHS).alias(
            "period_start_date"
        ),
    )
    # Safe to broadcast: session_stats has one row per threshold pair.
    recent_sessions = sessions.join(F.broadcast(session_stats), grid_keys).filter(
        date_of(SESSION_START) >= F.col("period_start_date")
    )

    is_top = F.col("overworker_rank") <= TOP_RANKS
    uses_default_thresholds = (F.col("gap_hours") == DEFAULT_SHIFT_RULES.gap_hours) & (
        F.col("long_shift_hours") == DEFAULT_SHIFT_RULES.long_shift_hours
    )
    overworker_counts = (
        rank_overworkers(aggregate_workloads(recent_sessions, grid_keys), grid_keys)
        .withColumn(
            "is_standard_top",
            F.max(is_top & uses_default_thresholds).over(Window.partitionBy("taxi_id")),
        )
        .groupBy(*grid_keys)
        .agg(
            F.count("*").alias("overworkers"),
            F.count_if(is_top).alias("top_100"),
            F.count_if(is_top & F.col("is_standard_top")).alias("shared_top_100"),
        )
    )
    threshold_grid = create_literal_df(
        raw_trips.sparkSession,
        product(gap_thresholds, long_shift_thresholds),
        "gap_hours int, long_shift_hours int",
    )
    count_columns = (
        "sessions",
        "long_shifts",
        "short_breaks",
        "overworkers",
        "top_100",
        "shared_top_100",
    )
    return (
        threshold_grid.join(session_stats, grid_keys, "left")
        .join(overworker_counts, grid_keys, "left")
        .select(*grid_keys, *(zero_if_null(name).alias(name) for name in count_columns))
    )


def run_leading_overworkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 overworker ranks over the latest three months for the dashboard."""
    return leading_overworkers(read_top_overworkers(spark, data_dir))


def run_taxi_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's working hours, long shifts and short breaks over the latest three months."""
    return taxi_workload(read_workloads(spark, data_dir))


def run_overworker_revenue_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue ranks of the top 100 overworkers to show whether they are also top earners."""
    overworkers, earners = run_concurrently(
        spark,
        lambda: read_top_overworkers(spark, data_dir),
        lambda: read_top_earners(spark, data_dir, "total_revenue"),
    )
    return overworker_revenue_overlap(overworkers, earners)


def run_overwork_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet-wide correlation between each overwork indicator and revenue."""
    workloads, earnings = run_concurrently(
        spark,
        lambda: read_workloads(spark, data_dir),
        lambda: materialize(
            latest_earnings(read_trips(spark, data_dir)).select(
                "taxi_id", "total_revenue"
            )
        ),
    )
    return compute_overwork_revenue_correlation(workloads, earnings)


def run_monthly_overworker_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overworker ranking at each month end to distinguish persistent from temporary overwork."""
    return compute_monthly_overworker_ranks(read_work_sessions(spark, data_dir))


def run_session_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the overwork results change with a 3-hour session gap or a 9-hour long-shift threshold."""
    return compute_session_threshold_sensitivity(read_trips(spark, data_dir))
