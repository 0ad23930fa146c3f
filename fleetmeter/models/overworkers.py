"""The overworkers mart: taxis with long working hours, long shifts and short breaks between shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import hours_to_minutes
from fleetmeter.functions.numbers import round_for_ranking
from fleetmeter.models.sessions import SESSION_START, read_work_sessions
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import ROLLING_MONTHS, get_latest_period
from fleetmeter.operators.ranking import RankSpec, dense_rank, percent_rank, with_ranks

# Score weights, and the minimum share of long shifts for a taxi to qualify as an overworker.
HOURS_WEIGHT = 0.5
LONG_SHIFT_WEIGHT = 0.3
SHORT_BREAK_WEIGHT = 0.2
MIN_LONG_SHIFT_SHARE = 0.3

HOURS_PERCENTILE = "total_working_hours_percentile"


def aggregate_workloads(
    sessions: DataFrame, within: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate hours, shifts, breaks and any `extra_aggs` per group and taxi.

    Hours are summed as whole minutes so that equal workloads tie exactly. The denominator of
    avg_break_hours counts all sessions, including those with a null break.
    """
    session_count = F.count("*")
    total_hours = F.sum(hours_to_minutes("session_duration_hours")) / 60
    return sessions.groupBy(*within, "taxi_id").agg(
        session_count.alias("total_sessions"),
        total_hours.alias("total_working_hours"),
        F.max("session_duration_hours").alias("max_working_hours"),
        F.sum("total_trips").alias("total_trips"),
        (total_hours / session_count).alias("working_hours_per_session"),
        (F.sum("total_trips") / session_count).alias("trips_per_session"),
        (
            F.sum(hours_to_minutes("break_before_session_hours")) / 60 / session_count
        ).alias("avg_break_hours"),
        F.min("break_before_session_hours").alias("min_break_hours"),
        F.sum("is_long_shift").alias("long_shift_count"),
        (F.sum("is_long_shift") / session_count).alias("long_shift_pct"),
        F.sum("is_short_break").alias("short_break_count"),
        (F.sum("is_short_break") / session_count).alias("short_break_pct"),
        *extra_aggs,
    )


def aggregate_latest_workloads(
    sessions: DataFrame, *extra_aggs: Column, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Run `aggregate_workloads` on sessions starting in the latest `months` months and prepend the period bounds.

    The sessions are read twice, so pass a stored table or a materialized result.
    """
    period = get_latest_period(sessions, SESSION_START, months)
    return aggregate_workloads(
        sessions.filter(period.covers(SESSION_START)), (), *extra_aggs
    ).select(*period.columns(), "*")


def hours_percentile() -> dict[str, RankSpec]:
    """Return the rank spec for the fraction of other taxis that worked strictly fewer hours; nulls rank lowest."""
    return {HOURS_PERCENTILE: percent_rank(F.col("total_working_hours"))}


def is_overworker() -> Column:
    """Return whether a workload meets the minimum share of long shifts and has at least one short break."""
    return (F.col("long_shift_pct") >= MIN_LONG_SHIFT_SHARE) & (
        F.col("short_break_count") > 0
    )


def overworker_score(percentile_column: str = HOURS_PERCENTILE) -> Column:
    """Return the weighted workload score, between 0 and 1."""
    return (
        HOURS_WEIGHT * F.col(percentile_column)
        + LONG_SHIFT_WEIGHT * F.col("long_shift_pct")
        + SHORT_BREAK_WEIGHT * F.col("short_break_pct")
    )


def rank_overworkers(workloads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Score, filter and rank overworkers per group. The hours percentile is computed over all taxis in the group."""
    scored = with_ranks(workloads, hours_percentile(), within).withColumn(
        "overworker_score", overworker_score()
    )
    rank_spec = dense_rank(round_for_ranking("overworker_score"))
    return with_ranks(
        scored.filter(is_overworker()), {"overworker_rank": rank_spec}, within
    )


def top_overworkers(sessions: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Return one ranked row per overworker in the latest `months` months of the stored work sessions."""
    return rank_overworkers(aggregate_latest_workloads(sessions, months=months))


def read_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `aggregate_latest_workloads` from the trips in `data_dir`."""
    return aggregate_latest_workloads(
        materialize(read_work_sessions(spark, data_dir).drop("session_id"))
    )


def read_top_overworkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `top_overworkers` from the trips in `data_dir`."""
    return rank_overworkers(read_workloads(spark, data_dir))
