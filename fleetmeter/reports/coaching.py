"""Coaching pilot reports that test whether coaching raises earnings per trip for volume-driven earners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio
from fleetmeter.functions.text import has_text, trim
from fleetmeter.models.daily import taxi_days
from fleetmeter.models.staging import profile_taxi_day_skew
from fleetmeter.operators.joins import broadcast_if_small
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.ranking import share_below, with_ranks
from fleetmeter.reports.earnings import run_efficient_earners
from fleetmeter.sources.tables import read_table, read_trips

COACHED = "coached"
CONTROL = "control"
OBSERVED_MONTHS = 3


def draw_coaching_pilot(segments: DataFrame, seed: int) -> DataFrame:
    """Assign a random half of the volume segment, rounded up, to coaching and the rest to control.

    Taxis are ordered by a hash of the seed and taxi ID, so assignment does not depend on row order or partitioning.
    """
    candidates = segments.filter("segment = 'volume'").select(
        "taxi_id", "total_trips", "driver_earnings_per_trip"
    )
    ranked = with_ranks(
        candidates, {"drawn_before": share_below(F.xxhash64(F.lit(seed), "taxi_id"))}
    )
    group = F.when(F.col("drawn_before") < 0.5, COACHED).otherwise(CONTROL)
    return ranked.select(*candidates.columns, group.alias("pilot_group"))


def deduplicate_enrolments(pilot_taxis: DataFrame) -> DataFrame:
    """Keep the earliest valid entry per taxi in the manually maintained pilot list, preferring coached on ties."""
    return (
        pilot_taxis.filter(has_text("taxi_id") & F.col("enrolled_on").isNotNull())
        .filter(F.col("pilot_group").isin(COACHED, CONTROL))
        .groupBy(trim("taxi_id").alias("taxi_id"))
        .agg(
            F.min_by(
                "pilot_group", F.struct("enrolled_on", F.col("pilot_group") == CONTROL)
            ).alias("pilot_group"),
            F.min("enrolled_on").alias("enrolled_on"),
        )
    )


def compute_coaching_pilot_effect(
    enrolled: DataFrame, daily: DataFrame, months: int = OBSERVED_MONTHS
) -> DataFrame:
    """Compute each enrolled taxi's earnings per trip before and after enrolment, and the mean change for controls."""
    phase_filters = {
        "before": f"trip_date >= add_months(enrolled_on, -{months}) AND trip_date < enrolled_on",
        "after": f"trip_date >= enrolled_on AND trip_date < add_months(enrolled_on, {months})",
    }
    trips = {
        phase: F.sum(F.when(F.expr(predicate), F.col("total_trips")))
        for phase, predicate in phase_filters.items()
    }
    changes = materialize(
        enrolled.join(daily, "taxi_id", "left")
        .groupBy(*enrolled.columns)
        .agg(
            *(
                zero_if_null(trips[phase]).alias(f"trips_{phase}")
                for phase in phase_filters
            ),
            *(
                ratio(
                    exact_sum("total_driver_earnings", where=predicate), trips[phase]
                ).alias(f"earnings_per_trip_{phase}")
                for phase, predicate in phase_filters.items()
            ),
        )
        .withColumn(
            "change",
            F.col("earnings_per_trip_after") - F.col("earnings_per_trip_before"),
        )
    )
    control_change = (
        changes.filter(F.col("pilot_group") == CONTROL).agg(F.avg("change")).scalar()
    )
    return changes.withColumn("control_change", control_change)


def run_draw_coaching_pilot(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Split the volume-driven top earners into coached and control groups by seeded random assignment."""
    return draw_coaching_pilot(run_efficient_earners(spark, data_dir), seed)


def run_coaching_pilot_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in coached taxis' earnings per trip after enrolment, compared with the control group."""
    enrolled = materialize(
        deduplicate_enrolments(read_table(spark, data_dir, "pilot_taxis"))
    )
    enrolled_ids = broadcast_if_small(
        enrolled.select(F.col("taxi_id").alias("enrolled_id")), enrolled.count()
    )
    raw = read_trips(spark, data_dir)
    enrolled_trips = raw.join(
        enrolled_ids, trim("taxi_id") == F.col("enrolled_id"), "left_semi"
    )
    return compute_coaching_pilot_effect(
        enrolled, taxi_days(enrolled_trips, profile_taxi_day_skew(raw))
    )
