"""Per-taxi reconciliation to verify that no trips or revenue are lost or double-counted between layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import exact_sum, zero_if_null
from fleetmeter.functions.text import has_text, trim
from fleetmeter.models.daily import TAXI_DAY_KEY, taxi_days
from fleetmeter.models.sessions import work_sessions
from fleetmeter.models.staging import (
    CLEANED_COLUMNS,
    REVENUE_COLUMNS,
    STAGED_COLUMNS,
    is_valid_trip,
    stage_trips,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.sieve import split_duplicate_candidates
from fleetmeter.quality.data_tests import (
    ModelReport,
    Outcome,
    check_model,
    warn_of_failures,
)
from fleetmeter.session import run_concurrently
from fleetmeter.sources.tables import read_trips

# Conditions that must hold for every taxi. A key duplicated within a taxi-day counts as one daily trip.
INVARIANTS = {
    "raw_rows": "raw_rows = rejected_rows + duplicate_rows + staged_rows",
    "session_trips": "session_trips = staged_rows",
    "daily_trips": "daily_trips <= staged_rows",
    "daily_revenue": "abs(daily_revenue - staged_revenue) <= 1e-12 * abs(staged_revenue)",
}


def reconcile_layers(
    raw_trips: DataFrame, staged: DataFrame, daily: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per source taxi with each layer's totals, computed independently of the other layers."""
    duplicate_candidates, _ = split_duplicate_candidates(raw_trips, trim("unique_key"))
    layer_metrics = [
        raw_trips.filter(has_text("taxi_id"))
        .groupBy(trim("taxi_id").alias("taxi_id"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_valid_trip()).alias("rejected_rows"),
        ),
        duplicate_candidates.filter(is_valid_trip())
        .selectExpr(*CLEANED_COLUMNS)
        .groupBy(*STAGED_COLUMNS)
        .count()
        .groupBy("taxi_id")
        .agg(F.sum(F.col("count") - 1).alias("duplicate_rows")),
        staged.groupBy("taxi_id").agg(
            F.count("*").alias("staged_rows"),
            exact_sum(*REVENUE_COLUMNS).alias("staged_revenue"),
        ),
        daily.groupBy("taxi_id").agg(
            F.count("*").alias("daily_rows"),
            F.sum("total_trips").alias("daily_trips"),
            exact_sum("total_revenue").alias("daily_revenue"),
        ),
        sessions.groupBy("taxi_id").agg(
            F.count("*").alias("session_rows"),
            F.sum("total_trips").alias("session_trips"),
        ),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_metrics
    )
    return (
        unioned.groupBy("taxi_id")
        .agg(
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in unioned.columns
                if name != "taxi_id"
            )
        )
        .select(
            "taxi_id",
            "raw_rows",
            "rejected_rows",
            "duplicate_rows",
            "staged_rows",
            "daily_rows",
            "daily_trips",
            "session_rows",
            "session_trips",
            "staged_revenue",
            "daily_revenue",
        )
    )


def check_invariants(metrics: DataFrame) -> ModelReport:
    """Count the taxis in the output of `reconcile_layers` that violate each of the INVARIANTS."""
    taxi_count, *violation_counts = metrics.agg(
        F.count("*"),
        *(F.count_if(~F.expr(invariant)) for invariant in INVARIANTS.values())
    ).first()
    return ModelReport(
        "reconcile_layers",
        taxi_count,
        tuple(Outcome(name, "law", n) for name, n in zip(INVARIANTS, violation_counts)),
    )


def run_reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each taxi's row counts and revenue from the source through both intermediate tables."""
    raw_trips = read_trips(spark, data_dir)
    daily, sessions = run_concurrently(
        spark,
        lambda: materialize(
            taxi_days(raw_trips).select(*TAXI_DAY_KEY, "total_trips", "total_revenue")
        ),
        lambda: materialize(
            work_sessions(raw_trips).select("taxi_id", "session_id", "total_trips")
        ),
    )
    metrics = materialize(
        reconcile_layers(raw_trips, stage_trips(raw_trips), daily, sessions)
    )
    warn_of_failures(
        [
            check_model("daily_metrics", daily, unique=TAXI_DAY_KEY),
            check_model("work_sessions", sessions, unique=("taxi_id", "session_id")),
            check_invariants(metrics),
        ]
    )
    return metrics
