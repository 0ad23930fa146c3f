"""The earners mart: per-taxi earnings and rankings over the latest rolling period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import SECONDS_PER_HOUR
from fleetmeter.functions.numbers import round_for_ranking, exact_sum
from fleetmeter.models.daily import taxi_days
from fleetmeter.models.staging import get_latest_trips
from fleetmeter.operators.periods import ROLLING_MONTHS, Period, get_latest_period
from fleetmeter.operators.ranking import dense_rank, filter_top_ranks, with_ranks
from fleetmeter.sources.tables import read_trips

RANKED_MEASURES = (
    "total_revenue",
    "total_driver_earnings",
    "total_tips",
    "tips_per_trip",
)
TOP_RANKS = 100

_HEADLINE_AMOUNTS = ("fare", "tips", "revenue", "driver_earnings")
_ALL_AMOUNTS = ("fare", "tips", "extras", "tolls", "revenue", "driver_earnings")
# Each entry is (unit name, denominator column, amounts to divide).
_RATE_DEFINITIONS = (
    ("trip", "total_trips", (*_ALL_AMOUNTS, "miles")),
    ("active_day", "active_days", _HEADLINE_AMOUNTS),
    ("mile", "total_miles", _ALL_AMOUNTS),
)


def period_earnings(daily_metrics: DataFrame, period: Period) -> DataFrame:
    """Return the unranked mart: each taxi's period totals and rates per trip, active day and mile."""
    return (
        daily_metrics.filter(period.covers("trip_date"))
        .groupBy("taxi_id")
        .agg(
            F.min("trip_date").alias("first_active_date"),
            F.max("trip_date").alias("last_active_date"),
            F.count("*").alias("active_days"),
            F.sum("total_seconds").alias("total_seconds"),
            F.sum("total_trips").alias("total_trips"),
            *(
                exact_sum(f"total_{name}").alias(f"total_{name}")
                for name in (*_ALL_AMOUNTS, "miles")
            ),
        )
        .selectExpr(
            "taxi_id",
            "first_active_date",
            "last_active_date",
            "active_days",
            "total_miles",
            f"total_seconds / {SECONDS_PER_HOUR} AS total_trip_hours",
            "total_trips",
            *(f"total_{name}" for name in _HEADLINE_AMOUNTS),
            *(
                f"try_divide(total_{name}, {denominator}) AS {name}_per_{unit}"
                for unit, denominator, amounts in _RATE_DEFINITIONS
                for name in amounts
            ),
            *(
                f"try_divide(total_tips, total_{name}) AS tips_pct_of_{name}"
                for name in ("fare", "driver_earnings")
            ),
        )
        .select(*period.columns(), "*")
    )


def rank_earnings(
    earnings: DataFrame, *measures: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add a descending dense rank, rank_by_<measure>, for each of `measures` (default: `RANKED_MEASURES`)."""
    rank_specs = {
        f"rank_by_{name}": dense_rank(round_for_ranking(name))
        for name in measures or RANKED_MEASURES
    }
    return with_ranks(earnings, rank_specs, within)


def filter_top_ranked_earners(
    earnings: DataFrame, measure: str, max_rank: int = TOP_RANKS
) -> DataFrame:
    """Keep the taxis in the top `max_rank` dense ranks by `measure`, adding rank_by_<measure>."""
    return filter_top_ranks(
        earnings, round_for_ranking(measure), max_rank, f"rank_by_{measure}"
    )


def top_earners(daily_metrics: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Return one ranked row per taxi active in the latest `months` months of the stored daily metrics."""
    return rank_earnings(
        period_earnings(
            daily_metrics, get_latest_period(daily_metrics, "trip_date", months)
        )
    )


def latest_earnings(raw: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Compute `period_earnings` for the latest `months` months directly from raw trips."""
    recent_trips, period = get_latest_trips(raw, months)
    return period_earnings(taxi_days(recent_trips), period)


def read_top_earners(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Build the earners mart from the trips in `data_dir`, ranked by `measures` (default: `RANKED_MEASURES`)."""
    return rank_earnings(latest_earnings(read_trips(spark, data_dir)), *measures)


def read_top_ranked_earners(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    """Apply `filter_top_ranked_earners` to the latest earnings from the trips in `data_dir`."""
    return filter_top_ranked_earners(
        latest_earnings(read_trips(spark, data_dir)), measure
    )
