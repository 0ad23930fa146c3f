"""Audits of staged trips: mismatched totals, invalid timestamps and overlapping trips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_of, month_of, fraction_of_day, whole_seconds
from fleetmeter.functions.numbers import exact_sum, zero_if_null, row_total
from fleetmeter.functions.text import trim
from fleetmeter.models.staging import (
    REVENUE_COLUMNS,
    clean_trips,
    read_staged_trips,
    stage_by_fingerprint,
)
from fleetmeter.operators.copies import deduplicate_trips, is_duplicate_of_previous
from fleetmeter.operators.crowding import SkewProfile
from fleetmeter.sources.schemas import END, START
from fleetmeter.sources.tables import read_trips

AMOUNT_TOLERANCE = 0.01
# Meters round trip start and end times to the quarter hour, which explains a difference of up to 15 minutes.
ROUNDING_SECONDS = 900

_SLICE_KEYS = ("taxi_id", "day", "slice")


def find_trip_total_mismatches(trips: DataFrame) -> DataFrame:
    """Summarize per month and company how often and by how much trip_total differs from the sum of the four charges."""
    difference = F.col("difference")
    return (
        trips.withColumn(
            "difference",
            row_total("trip_total", *(f"-{charge}" for charge in REVENUE_COLUMNS)),
        )
        .groupBy(month_of(START).alias("month"), "taxi_company")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(difference.isNull()).alias("missing_totals"),
            F.count_if(difference >= AMOUNT_TOLERANCE).alias("totals_above"),
            F.count_if(difference <= -AMOUNT_TOLERANCE).alias("totals_below"),
            exact_sum("difference").alias("net_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


def _classify_timestamp_issue() -> Column:
    return (
        F.when(F.col(END).isNull(), "missing_end")
        .when(F.col(END) < F.col(START), "end_before_start")
        .when(
            F.abs(whole_seconds(START, END) - F.col("trip_seconds")) > ROUNDING_SECONDS,
            "length_mismatch",
        )
    )


def suspect_trip_times(raw_trips: DataFrame) -> DataFrame:
    """Return the staged trips whose timestamps would distort work sessions, each with the first issue found."""
    return stage_by_fingerprint(
        raw_trips, where=_classify_timestamp_issue().isNotNull()
    ).select(
        "unique_key",
        "taxi_id",
        START,
        END,
        "trip_seconds",
        whole_seconds(START, END).alias("clock_seconds"),
        _classify_timestamp_issue().alias("problem"),
    )


def _aggregate_trip_events(raw_trips: DataFrame) -> DataFrame:
    """Aggregate per taxi and timestamp: trips started, net change in active trips, and latest start of any ending trip."""
    has_duration = F.col(END) > F.col(START)
    event_exprs = (
        "taxi_id",
        f"stack(2, {START}, 1, NULL, {END}, -1, {START}) AS (instant, change, began)",
    )
    skew_profile = SkewProfile(
        raw_trips.filter(has_duration).selectExpr(*event_exprs),
        [trim("taxi_id"), date_of("instant")],
    )
    slice_plan = skew_profile.plan_slices(fraction_of_day("instant"))
    trips = clean_trips(raw_trips).filter(has_duration)
    hash_columns = ("key_hash", "content_hash")
    events = (trips if slice_plan.is_even else deduplicate_trips(trips)).selectExpr(
        *event_exprs, *hash_columns
    )
    sliced = events.withColumns({"day": date_of("instant"), "slice": slice_plan.number})
    if slice_plan.is_even:
        # Duplicates land in the same slice, so deduplication needs no extra shuffle.
        event_keys = ("instant", "change", *hash_columns)
        is_duplicate = is_duplicate_of_previous(
            Window.partitionBy(*_SLICE_KEYS).orderBy(*event_keys), *event_keys
        )
        sliced = sliced.withColumn("is_copy", is_duplicate).filter(
            "is_copy IS NOT TRUE"
        )
    return sliced.groupBy(*_SLICE_KEYS, "instant").agg(
        F.count_if(F.col("change") > 0).alias("starts"),
        F.sum("change").alias("change"),
        F.max("began").alias("began"),
    )


def overlapping_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the taxi ids that have concurrent staged trips and therefore cannot represent a single driver.

    Uses a sweep line over each taxi's start and end events to avoid a self-join. Each day, or slice of a skewed day,
    is swept independently with a running count from 0; its summary row is then offset by the trips still active at
    its start. A trip is non-overlapping if its taxi has no event between its start and end and no other active trip
    in that time. No trip remains active when it ends, so only events at a slice's minimum count can end such a trip.
    """
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy("instant")
    has_single_end = (F.col("starts") - F.col("change")) == 1
    running_counts = _aggregate_trip_events(raw_trips).withColumns(
        {
            "level": F.sum("change").over(
                slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "previous_instant": F.lag("instant").over(slice_window),
            "began": F.when(has_single_end, F.col("began")),
        }
    )
    count_after_ends = F.col("level") - F.col("starts")
    with_min_count = running_counts.withColumn(
        "floor", F.min(count_after_ends).over(Window.partitionBy(*_SLICE_KEYS))
    ).withColumn("began", F.when(count_after_ends == F.col("floor"), F.col("began")))
    slice_summaries = with_min_count.groupBy(*_SLICE_KEYS, "floor").agg(
        F.sum("starts").alias("trips"),
        F.sum("change").alias("change"),
        F.max("level").alias("peak"),
        F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("peak_instant"),
        F.max("instant").alias("last_instant"),
        F.count_if(F.col("began") == F.col("previous_instant")).alias("unbroken"),
        F.max(F.when(F.col("previous_instant").isNull(), F.col("began"))).alias(
            "overnight_began"
        ),
    )

    taxi_window = Window.partitionBy("taxi_id").orderBy("day", "slice")
    active_at_start = zero_if_null(
        F.sum("change").over(taxi_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uninterrupted_across_slices = zero_if_null(
        (F.col("overnight_began") == F.lag("last_instant").over(taxi_window)).cast(
            "int"
        )
    )
    return (
        slice_summaries.withColumns(
            {
                "peak": active_at_start + F.col("peak"),
                "alone": F.when(
                    active_at_start + F.col("floor") == 0,
                    F.col("unbroken") + uninterrupted_across_slices,
                ).otherwise(0),
            }
        )
        .groupBy("taxi_id")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("trips") - F.sum("alone")).alias("overlapping_trips"),
            F.max("peak").alias("max_concurrent"),
            F.min_by("peak_instant", F.struct(-F.col("peak"), "peak_instant")).alias(
                "first_peak_timestamp"
            ),
        )
        .filter(F.col("max_concurrent") > 1)
    )


def run_trip_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies and months whose reported totals differ from the sum of the revenue columns."""
    return find_trip_total_mismatches(read_staged_trips(spark, data_dir))


def run_suspect_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips with missing, reversed or inconsistent timestamps, as these distort work sessions."""
    return suspect_trip_times(read_trips(spark, data_dir))


def run_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi ids with concurrent trips, whose hours cannot be attributed to a single driver."""
    return overlapping_trips(read_trips(spark, data_dir))
