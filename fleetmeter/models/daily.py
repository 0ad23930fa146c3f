"""Daily metrics: trips, distance, duration and revenue per taxi and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import exact_sum, row_total_sql
from fleetmeter.functions.text import trim, trim_sql
from fleetmeter.models.staging import (
    EARNINGS_COLUMNS,
    REVENUE_COLUMNS,
    clean_trips,
    profile_taxi_day_skew,
)
from fleetmeter.operators.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_trips,
    is_duplicate_of_previous,
)
from fleetmeter.operators.crowding import SkewProfile
from fleetmeter.operators.sieve import split_duplicate_candidates
from fleetmeter.sources.schemas import END, START
from fleetmeter.sources.tables import read_table, read_trips

TAXI_DAY_KEY = ("taxi_id", "trip_date")

# Each metric's source column and aggregate function. All of them can be re-aggregated from partial results.
_METRIC_AGGREGATIONS = {
    "taxi_company": ("taxi_company", F.min),
    "total_trips": ("new_keys", F.sum),
    "total_miles": ("trip_miles", exact_sum),
    "max_trip_miles": ("trip_miles", F.max),
    "total_seconds": ("trip_seconds", F.sum),
    "max_trip_seconds": ("trip_seconds", F.max),
    "first_trip_start_datetime": (START, F.min),
    "last_trip_end_datetime": (END, F.max),
    **{f"total_{charge}": (charge, exact_sum) for charge in REVENUE_COLUMNS},
}
_PER_TRIP_METRICS = ("revenue", "driver_earnings", *REVENUE_COLUMNS, "seconds", "miles")


def _deduplicate_sorted(trips: DataFrame) -> DataFrame:
    """Deduplicate sliced trips and set new_keys to 1 on one row per key and taxi-day, in a single shuffle."""
    key_window = Window.partitionBy(*TAXI_DAY_KEY, "slice").orderBy(
        "key_hash", "content_hash"
    )
    return trips.withColumns(
        {
            "is_copy": is_duplicate_of_previous(key_window, "key_hash", "content_hash"),
            "new_keys": F.when(
                is_duplicate_of_previous(key_window, "key_hash"), 0
            ).otherwise(1),
        }
    ).filter("is_copy IS NOT TRUE")


def _deduplicate_with_key_rows(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and add one marker row with new_keys = 1 per key and taxi-day.

    This avoids sorting by taxi-day, so it also works for streaming input and for trips with a hot key.
    """
    daily_key_hash = F.xxhash64(*TAXI_DAY_KEY, "unique_key").alias("content_hash")
    key_rows = trips.select(
        *TAXI_DAY_KEY, "key_hash", daily_key_hash, F.lit(1).alias("new_keys")
    )
    required_columns = dict.fromkeys(
        [
            *TAXI_DAY_KEY,
            *FINGERPRINT_COLUMNS,
            *(source for source, _ in _METRIC_AGGREGATIONS.values()),
        ]
    )
    return deduplicate_trips(
        trips.unionByName(key_rows, allowMissingColumns=True).select(*required_columns)
    )


def _with_metric_columns(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*",
        *(
            f"{source} AS {name}"
            for name, (source, _) in _METRIC_AGGREGATIONS.items()
            if source != name
        ),
    )


def _aggregate_metrics(metrics: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the metrics by taxi-day and any additional grouping columns in `extra_keys`."""
    return metrics.groupBy(*TAXI_DAY_KEY, *extra_keys).agg(
        *(
            agg_func(name).alias(name)
            for name, (_, agg_func) in _METRIC_AGGREGATIONS.items()
            if name not in extra_keys
        )
    )


def _compute_daily_totals(raw: DataFrame, skew_profile: SkewProfile) -> DataFrame:
    trips = clean_trips(raw)
    hash_fraction = F.expr(f"pmod(hash({trim_sql('unique_key')}), 1000000) / 1e6")
    slice_plan = None if raw.isStreaming else skew_profile.plan_slices(hash_fraction)
    if slice_plan is None or not slice_plan.is_even:
        return _aggregate_metrics(
            _with_metric_columns(_deduplicate_with_key_rows(trips))
        )
    metrics = _with_metric_columns(
        _deduplicate_sorted(trips.withColumn("slice", slice_plan.number))
    )
    # Spark cannot use hash aggregation for string aggregates, so group by company until few rows are left.
    return _aggregate_metrics(_aggregate_metrics(metrics, "slice", "taxi_company"))


def _preaggregate_totals(raw: DataFrame) -> DataFrame:
    """Compute daily totals, aggregating trips whose key occurs once map-side, as they need no deduplication."""
    duplicate_candidates, unique_trips = map(
        clean_trips, split_duplicate_candidates(raw, trim("unique_key"))
    )
    deduplicated = _deduplicate_with_key_rows(duplicate_candidates)
    trips = deduplicated.union(
        unique_trips.withColumn("new_keys", F.lit(1)).select(*deduplicated.columns)
    )
    return _aggregate_metrics(
        _aggregate_metrics(_with_metric_columns(trips), "taxi_company")
    )


def taxi_days(
    raw: DataFrame, skew_profile: SkewProfile | None = None, presum: bool = False
) -> DataFrame:
    """Stage raw trips and compute their daily metrics, without calendar columns.

    A key that is repeated within a taxi-day counts as one trip, but all its rows contribute to the sums. A taxi
    that drove for several companies that day is listed under the first in code point order.

    `skew_profile` may be shared with other models, or computed from a superset of `raw` that is cheaper to read.
    With `presum` no profile is needed: at the cost of extra scans, only key hashes, partial sums and trips that
    share a key are shuffled.
    """
    charge_columns = [f"total_{charge}" for charge in REVENUE_COLUMNS]
    return (
        (
            _preaggregate_totals(raw)
            if presum
            else _compute_daily_totals(raw, skew_profile or profile_taxi_day_skew(raw))
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(charge_columns)})",
            f"{row_total_sql(*charge_columns)} AS total_revenue",
            f"{row_total_sql(*(f'total_{charge}' for charge in EARNINGS_COLUMNS))} AS total_driver_earnings",
            *charge_columns,
        )
        .selectExpr(
            "*",
            *(
                f"total_{name} / total_trips AS {name}_per_trip"
                for name in _PER_TRIP_METRICS
            ),
        )
    )


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per holiday_date with its trimmed, uppercased name, taking the first name in sort order."""
    return holidays.groupBy("holiday_date").agg(
        F.min(F.upper(trim("holiday_name"))).alias("holiday_name")
    )


def with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add holiday_name and the 0/1 flag is_holiday by trip_date. The broadcast has at most one row per date."""
    calendar = holiday_calendar(holidays).withColumnRenamed("holiday_date", "trip_date")
    return df.join(F.broadcast(calendar), "trip_date", "left").selectExpr(
        "*", "int(holiday_name IS NOT NULL) AS is_holiday"
    )


def daily_metrics(
    raw: DataFrame,
    holidays: DataFrame,
    skew_profile: SkewProfile | None = None,
    presum: bool = False,
) -> DataFrame:
    """Return one row of metrics per taxi and start date of the staged trips, with weekday, holiday and company."""
    return with_holidays(taxi_days(raw, skew_profile, presum), holidays).selectExpr(
        *TAXI_DAY_KEY,
        "date_format(trip_date, 'EEEE') AS day_of_week",
        "is_holiday",
        "holiday_name",
        "* EXCEPT (taxi_id, trip_date, is_holiday, holiday_name)",
    )


def read_taxi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips in `data_dir` and compute `taxi_days`."""
    return taxi_days(read_trips(spark, data_dir))


def read_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips and holidays in `data_dir` and compute `daily_metrics`."""
    return daily_metrics(
        read_trips(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
