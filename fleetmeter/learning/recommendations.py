"""Pickup zone and shift window recommendations per taxi, based on efficient taxis with similar work patterns.

A *slot* is a pickup area in a four-hour window. Slots are scored by hourly earnings, where a trip's hours include
the preceding wait, so that low-demand slots are penalized for idle time. A recommendation is only useful if the
taxi can act on it, so each slot is weighted by the share of its hours that the taxi could spend there.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import SECONDS_PER_HOUR, whole_minutes
from fleetmeter.functions.numbers import round_for_ranking, exact_sum, zero_if_null
from fleetmeter.models.sessions import DEFAULT_SHIFT_RULES, build_trip_sequence
from fleetmeter.models.staging import get_latest_trips
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize
from fleetmeter.quality.ranking_audits import is_implausible
from fleetmeter.reports.earnings import find_efficient_taxis
from fleetmeter.sources.schemas import PICKUP_AREA, START
from fleetmeter.sources.tables import read_table, read_trips

SHIFT_WINDOW_HOURS = 4
NUM_RECOMMENDATIONS = 3
# Time beyond this cap counts as rest, not waiting. A session's first trip gets an imputed wait of half the cap.
MAX_WAIT_MINUTES = 60
# Prior strength: the number of hours at which observed data weighs as much as the wider group's estimate.
PRIOR_HOURS = 20
# Number of top slots per window that are candidates even for taxis with no pickups in that district and window.
CITYWIDE_SLOTS = 5

_WINDOW_COLUMN = "window_start_hour"
_SLOT_KEY = ["community_area", "area_name", "district", _WINDOW_COLUMN]


def aggregate_taxi_slots(raw_trips: DataFrame) -> DataFrame:
    """Aggregate the count, earnings and hours (including waits) of plausible trips by taxi, pickup area and window."""
    wait_minutes = F.greatest(
        F.least(whole_minutes("previous_end", START), F.lit(MAX_WAIT_MINUTES)), F.lit(0)
    )
    wait_minutes = F.when(
        F.col("trip_in_session") == 1, MAX_WAIT_MINUTES // 2
    ).otherwise(wait_minutes)
    window_start_hour = (
        F.floor(F.hour(START) / SHIFT_WINDOW_HOURS) * SHIFT_WINDOW_HOURS
    ).cast("int")
    return (
        build_trip_sequence(raw_trips, "unique_key")
        .with_sessions(DEFAULT_SHIFT_RULES.gap_minutes)
        .filter((F.col("earnings") > 0) & ~is_implausible())
        .groupBy(
            "taxi_id",
            F.col(PICKUP_AREA).alias("community_area"),
            window_start_hour.alias(_WINDOW_COLUMN),
        )
        .agg(
            F.count("*").alias("trips"),
            exact_sum("earnings").alias("earnings"),
            (F.sum(F.col("trip_seconds") + 60 * wait_minutes) / SECONDS_PER_HOUR).alias(
                "hours"
            ),
        )
    )


def recommend_zones_and_shifts(
    taxi_slots: DataFrame,
    efficient_taxis: DataFrame,
    areas: DataFrame,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend up to `top_n` slots per taxi whose expected hourly earnings exceed the taxi's current ones.

    `taxi_slots` is the output of `aggregate_taxi_slots`. A slot's rate is that of the `efficient_taxis` with the
    same usual window as the taxi, shrunk toward the slot's rate across all taxis, which in turn is shrunk toward
    the fleet-wide rate. Expected earnings are the taxi's hourly earnings times that rate, divided by the mean rate
    of the slots it works. `reach` is the product of the taxi's share of hours in the window, its share of those
    hours in the district, and the slot's share of district demand.
    """
    enriched_slots = materialize(
        taxi_slots.join(areas.select(*_SLOT_KEY[:3]), "community_area")
    )
    by_taxi = Window.partitionBy("taxi_id")
    by_taxi_and_window = Window.partitionBy("taxi_id", _WINDOW_COLUMN)
    work_patterns = materialize(
        enriched_slots.groupBy("taxi_id", _WINDOW_COLUMN, "district")
        .agg(exact_sum("hours").alias("district_hours"))
        .withColumn(
            "window_hours",
            round_for_ranking(F.sum("district_hours").over(by_taxi_and_window)),
        )
        .withColumn(
            "usual_window",
            F.max_by(_WINDOW_COLUMN, F.struct("window_hours", _WINDOW_COLUMN)).over(
                by_taxi
            ),
        )
    )
    shift_windows = work_patterns.select(
        "taxi_id", _WINDOW_COLUMN, "window_hours", "usual_window"
    ).distinct()
    taxi_activity = enriched_slots.join(
        prepare_lookup(work_patterns.select("taxi_id", "usual_window").distinct()),
        "taxi_id",
    )

    fleet_slots = prepare_lookup(_aggregate_fleet_slots(enriched_slots))
    peer_stats = prepare_lookup(
        taxi_activity.join(efficient_taxis, "taxi_id", "left_semi")
        .groupBy("usual_window", *_SLOT_KEY)
        .agg(
            *_sum_earnings_and_hours("peer_"),
            F.sum("trips").alias("efficient_peer_trips"),
        )
    )

    def with_peer_rate(df: DataFrame) -> DataFrame:
        rate = _smoothed_hourly_rate(
            zero_if_null("peer_earnings"),
            zero_if_null("peer_hours"),
            F.col("fleet_rate"),
        )
        return df.join(peer_stats, ["usual_window", *_SLOT_KEY], "left").withColumn(
            "rate", rate
        )

    taxi_baselines = (
        with_peer_rate(taxi_activity.join(fleet_slots, _SLOT_KEY))
        .groupBy("taxi_id")
        .agg(
            *_sum_earnings_and_hours("own_"),
            (exact_sum("rate * hours") / exact_sum("hours")).alias("usual_rate"),
        )
    )
    district_candidates = work_patterns.join(
        fleet_slots, [_WINDOW_COLUMN, "district"]
    ).drop("district_hours")
    citywide_candidates = shift_windows.join(
        fleet_slots.filter("is_citywide"), _WINDOW_COLUMN
    )
    taxi_district_share = _smoothed_hourly_rate(
        zero_if_null("district_hours"), F.col("window_hours"), F.col("district_share")
    )
    own_hourly_earnings = F.col("own_earnings") / F.col("own_hours")
    gain = round_for_ranking(
        F.col("reach")
        * (F.col("expected_hourly_earnings") - F.col("own_hourly_earnings"))
    )
    return (
        with_peer_rate(
            district_candidates.filter("NOT is_citywide").unionByName(
                citywide_candidates
            )
        )
        .join(
            work_patterns.select(
                "taxi_id", _WINDOW_COLUMN, "district", "district_hours"
            ),
            ["taxi_id", _WINDOW_COLUMN, "district"],
            "left",
        )
        .join(taxi_baselines, "taxi_id")
        .withColumns(
            {
                "expected_hourly_earnings": own_hourly_earnings
                * F.col("rate")
                / F.col("usual_rate"),
                "own_hourly_earnings": own_hourly_earnings,
                "reach": F.col("window_hours")
                / F.col("own_hours")
                * taxi_district_share
                * F.col("demand_share"),
            }
        )
        .filter(F.round(F.col("rate") / F.col("usual_rate"), 4) > 1)
        .withColumn(
            "recommendation_no",
            F.row_number().over(by_taxi.orderBy(gain.desc(), *_SLOT_KEY)),
        )
        .filter(F.col("recommendation_no") <= top_n)
        .select(
            "taxi_id",
            "recommendation_no",
            *_SLOT_KEY,
            (F.col(_WINDOW_COLUMN) + SHIFT_WINDOW_HOURS).alias("window_end_hour"),
            "expected_hourly_earnings",
            "own_hourly_earnings",
            "reach",
            "supporting_trips",
            zero_if_null("efficient_peer_trips").alias("efficient_peer_trips"),
        )
    )


def _sum_earnings_and_hours(prefix: str) -> list[Column]:
    return [exact_sum(name).alias(f"{prefix}{name}") for name in ("earnings", "hours")]


def _smoothed_hourly_rate(amount: Column, hours: Column, prior_rate: Column) -> Column:
    """Return `amount` per hour, shrunk toward `prior_rate`; the shrinkage decreases as `hours` grows."""
    return (amount + PRIOR_HOURS * prior_rate) / (hours + PRIOR_HOURS)


def _aggregate_fleet_slots(taxi_slots: DataFrame) -> DataFrame:
    """Compute each slot's rate across all taxis, its share of district hours and the district's share of window hours."""
    by_window = Window.partitionBy(_WINDOW_COLUMN)
    by_district = Window.partitionBy(_WINDOW_COLUMN, "district")
    overall_rate = taxi_slots.agg(exact_sum("earnings") / exact_sum("hours")).scalar()
    by_rate_desc = by_window.orderBy(
        round_for_ranking("fleet_rate").desc(), "community_area"
    )
    return (
        taxi_slots.groupBy(*_SLOT_KEY)
        .agg(*_sum_earnings_and_hours(""), F.sum("trips").alias("supporting_trips"))
        .withColumn(
            "fleet_rate",
            _smoothed_hourly_rate(F.col("earnings"), F.col("hours"), overall_rate),
        )
        .select(
            *_SLOT_KEY,
            "supporting_trips",
            "fleet_rate",
            (F.col("hours") / F.sum("hours").over(by_district)).alias("demand_share"),
            (F.sum("hours").over(by_district) / F.sum("hours").over(by_window)).alias(
                "district_share"
            ),
            (F.row_number().over(by_rate_desc) <= CITYWIDE_SLOTS).alias("is_citywide"),
        )
    )


def run_recommend_zones_and_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend pickup areas and shift windows that raise each taxi's hourly earnings and fit its work pattern."""
    recent_trips, period = get_latest_trips(read_trips(spark, data_dir))
    areas = read_table(spark, data_dir, "community_areas")
    return recommend_zones_and_shifts(
        aggregate_taxi_slots(recent_trips),
        find_efficient_taxis(recent_trips, period),
        areas,
    )
