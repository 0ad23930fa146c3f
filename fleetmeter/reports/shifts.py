"""Work session reports: trip breaks, hourly productivity, utilization and the revenue impact of rest rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import (
    SECONDS_PER_HOUR,
    hours_to_minutes,
    month_of,
    whole_minutes,
)
from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio
from fleetmeter.models.overworkers import aggregate_latest_workloads, rank_overworkers
from fleetmeter.models.sessions import (
    SESSION_START,
    DEFAULT_SHIFT_RULES,
    ShiftRules,
    sessionize_trips,
    derive_session_columns,
    build_trip_sequence,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.schemas import END, START
from fleetmeter.sources.tables import read_trips

# The final shift-hour bucket, which also includes all later hours.
LAST_SHIFT_HOUR = 24


def trip_breaks(
    raw_trips: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES
) -> DataFrame:
    """Return each staged trip with its session and the break since the taxi's previous trip (negative on overlap)."""
    trips = build_trip_sequence(raw_trips, "unique_key").with_sessions(
        rules.gap_minutes
    )
    return trips.select(
        "unique_key",
        "taxi_id",
        START,
        END,
        F.col("previous_end").alias("previous_trip_end_timestamp"),
        (whole_minutes("previous_end", START) / 60).alias("break_hours"),
        (F.col("trip_in_session") == 1).alias("is_new_session"),
        "session_id",
        "trip_in_session",
    )


def rest_rule_revenue_cost(
    raw_trips: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES
) -> DataFrame:
    """Estimate each taxi's revenue at risk in the latest rolling period under a shift cap and a minimum rest time.

    The cap is the long-shift threshold and the minimum rest is the short-break threshold. Trips are not
    re-sessionized under these limits.
    """
    revenue_filters = {
        "total_revenue": None,
        "over_cap_revenue": f"{START} > session_start + INTERVAL {rules.long_shift_hours} HOURS",
        "rest_time_revenue": f"{START} < rest_start + INTERVAL {rules.short_break_hours} HOURS",
    }
    session_totals = (
        build_trip_sequence(raw_trips, "revenue")
        .with_sessions(rules.gap_minutes)
        .groupBy("taxi_id", "session_id", "rest_start")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.count("*").alias("trips"),
            *(
                exact_sum("revenue", where=condition).alias(name)
                for name, condition in revenue_filters.items()
            ),
        )
    )
    sessions = materialize(
        derive_session_columns(session_totals, rules, list(revenue_filters))
    )
    workloads = aggregate_latest_workloads(
        sessions,
        *(zero_if_null(exact_sum(name)).alias(name) for name in revenue_filters),
    )
    ranks = rank_overworkers(workloads).select("taxi_id", "overworker_rank")
    share_at_stake = ratio(
        F.col("over_cap_revenue") + F.col("rest_time_revenue"), "total_revenue"
    )
    return workloads.select(
        "taxi_id", *revenue_filters, share_at_stake.alias("share_at_stake")
    ).join(ranks, "taxi_id", "left")


def shift_hour_productivity(
    raw_trips: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES
) -> DataFrame:
    """Aggregate trips and earnings by shift hour, with earnings per trip and per session that reaches that hour."""
    shift_hour = F.least(
        F.floor(whole_minutes("session_start", START) / 60), F.lit(LAST_SHIFT_HOUR)
    ).cast("int")
    session_keys = ["taxi_id", "session_id"]
    # Grouping sets compute both the totals per hour and the last hour of each session in a single pass.
    hourly_totals = (
        build_trip_sequence(raw_trips, "earnings")
        .with_sessions(rules.gap_minutes)
        .withColumns({"shift_hour": shift_hour, "hour": shift_hour})
        .groupingSets([["shift_hour"], session_keys], "shift_hour", *session_keys)
        .agg(
            F.max("hour").alias("hour"),
            F.count("*").alias("trips"),
            exact_sum("earnings").alias("earnings"),
        )
        .groupBy("hour")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE session_id IS NULL) AS {name}")
                for name in ("trips", "earnings")
            ),
            F.count("session_id").alias("ended"),
        )
    )
    # A session counts toward every hour up to its last one, including hours in which no trip starts.
    return (
        hourly_totals.withColumn("shift_hour", F.explode(F.sequence(F.lit(0), "hour")))
        .groupBy("shift_hour")
        .agg(
            zero_if_null(F.expr("sum(trips) FILTER (WHERE hour = shift_hour)")).alias(
                "trips"
            ),
            F.sum("ended").alias("sessions_reaching"),
            zero_if_null(exact_sum("earnings", where="hour = shift_hour")).alias(
                "driver_earnings"
            ),
        )
        .withColumns(
            {
                "earnings_per_session": ratio("driver_earnings", "sessions_reaching"),
                "earnings_per_trip": ratio("driver_earnings", "trips"),
            }
        )
    )


def session_utilization(
    raw_trips: DataFrame, rules: ShiftRules = DEFAULT_SHIFT_RULES
) -> DataFrame:
    """Compute utilization (trip time / session time) and earnings per working hour for each taxi and month.

    Only sessions with a positive duration are included, each attributed to its start month. Overlapping trips can
    push utilization above 1.
    """
    sum_columns = ("trip_seconds", "earnings")
    return (
        sessionize_trips(
            build_trip_sequence(raw_trips, *sum_columns), rules, sum_columns
        )
        .filter(F.col("session_duration_hours") > 0)
        .groupBy("taxi_id", month_of(SESSION_START).alias("month"))
        .agg(
            F.count("*").alias("sessions"),
            (F.sum(hours_to_minutes("session_duration_hours")) / 60).alias(
                "working_hours"
            ),
            (F.sum("trip_seconds") / SECONDS_PER_HOUR).alias("trip_hours"),
            exact_sum("earnings").alias("driver_earnings"),
        )
        .withColumns(
            {
                "utilization": ratio("trip_hours", "working_hours"),
                "earnings_per_working_hour": ratio("driver_earnings", "working_hours"),
            }
        )
    )


def run_trip_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip's preceding break and position in its session, as a drill-down for the overwork reports."""
    return trip_breaks(read_trips(spark, data_dir))


def run_rest_rule_revenue_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's revenue at risk from capping shifts at 12 hours and requiring 8 hours of rest."""
    return rest_rule_revenue_cost(read_trips(spark, data_dir))


def run_shift_hour_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earnings for each additional hour of a session to show whether long shifts are worthwhile."""
    return shift_hour_productivity(read_trips(spark, data_dir))


def run_session_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization and earnings per working hour for each taxi and month."""
    return session_utilization(read_trips(spark, data_dir))
