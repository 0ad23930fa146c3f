"""Staged trips: the raw source cleaned, validated and deduplicated. All other models build on these rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_literal, date_of
from fleetmeter.functions.numbers import total_is_positive_sql
from fleetmeter.functions.text import (
    normalize_company_name_sql,
    has_text_sql,
    trim,
    trim_sql,
)
from fleetmeter.operators.copies import deduplicate_trips, with_fingerprint
from fleetmeter.operators.crowding import SkewProfile
from fleetmeter.operators.periods import ROLLING_MONTHS, Period, get_latest_date
from fleetmeter.operators.sieve import split_duplicate_candidates, bloom_filter_sql
from fleetmeter.sources.schemas import DROPOFF_TRACT, PICKUP_TRACT, START, TRIPS_SCHEMA
from fleetmeter.sources.tables import read_trips

# Revenue is what the passenger pays; earnings are the portion the driver keeps.
REVENUE_COLUMNS = ("fare", "tips", "tolls", "extras")
EARNINGS_COLUMNS = ("fare", "tips")

# Payment types for which tips are recorded; cash tips are not.
TIP_RECORDING_PAYMENTS = ("CREDIT CARD", "MOBILE")

# Maps each rejection reason to the predicate a raw trip must satisfy. A null result counts as a failure.
VALIDATION_RULES = {
    "missing_key": has_text_sql("unique_key"),
    "missing_taxi": has_text_sql("taxi_id"),
    "missing_start": f"{START} IS NOT NULL",
    "too_short": "trip_seconds > 30",
    "no_charges": total_is_positive_sql(*REVENUE_COLUMNS),
}
STAGED_COLUMNS = [
    "taxi_company" if name == "company" else name for name in TRIPS_SCHEMA.names
]

_VALID_TRIP_SQL = " AND ".join(VALIDATION_RULES.values())
_TRIMMED_COLUMNS = (
    "unique_key",
    "taxi_id",
    "payment_type",
    "pickup_location",
    "dropoff_location",
)


def _cleaned_column_sql(name: str) -> str:
    if name == "company":
        return f"{normalize_company_name_sql(name)} AS taxi_company"
    if name in _TRIMMED_COLUMNS:
        return f"{trim_sql(name)} AS {name}"
    if name in REVENUE_COLUMNS:
        return f"coalesce({name}, 0) AS {name}"
    return name


CLEANED_COLUMNS = [_cleaned_column_sql(name) for name in TRIPS_SCHEMA.names]

# DISTINCT normalizes -0.0 to 0.0; adding zero does the same for the rows that bypass it.
_ZERO_NORMALIZED_COLUMNS = [
    f"{name} + 0D AS {name}" if field.dataType.typeName() == "double" else name
    for name, field in zip(STAGED_COLUMNS, TRIPS_SCHEMA)
]


def is_valid_trip() -> Column:
    """Return whether a raw trip passes all validation rules; never null."""
    return F.expr(f"coalesce({_VALID_TRIP_SQL}, false)")


def trip_date() -> Column:
    """Return the trip's start date as trip_date."""
    return F.expr(f"date({START}) AS trip_date")


def with_trip_date(trips: DataFrame) -> DataFrame:
    """Add trip_date if it is missing. An existing one is kept because it may be the partition column."""
    return trips if "trip_date" in trips.columns else trips.select("*", trip_date())


def start_hour() -> Column:
    """Return the hour of the day in which a trip starts."""
    return F.expr(f"hour({START}) AS start_hour")


def is_tip_recording_payment() -> Column:
    """Return whether a staged trip's payment type records tips."""
    return F.upper("payment_type").isin(*TIP_RECORDING_PAYMENTS)


def has_both_tracts() -> Column:
    """Return whether the pickup and dropoff census tracts are both non-null (not suppressed)."""
    return F.col(PICKUP_TRACT).isNotNull() & F.col(DROPOFF_TRACT).isNotNull()


def clean_trips(raw: DataFrame) -> DataFrame:
    """Filter to valid trips, trim strings, fill null charges with zero and normalize the company name.

    Adds the fingerprint used for deduplication and trip_date, but does not remove duplicates.
    """
    return with_fingerprint(
        raw.filter(_VALID_TRIP_SQL).selectExpr(*CLEANED_COLUMNS)
    ).select("*", trip_date())


def stage_trips(raw: DataFrame) -> DataFrame:
    """Return valid trips deduplicated on all cleaned columns. Distinct rows that share a unique_key are all kept.

    A trip whose key occurs once cannot be a duplicate, so only the rest are shuffled for a full-row comparison.
    """
    splits = split_duplicate_candidates(
        raw.select(*TRIPS_SCHEMA.names), trim("unique_key")
    )
    duplicate_candidates, unique_trips = (
        df.filter(_VALID_TRIP_SQL).selectExpr(*CLEANED_COLUMNS) for df in splits
    )
    return unique_trips.selectExpr(*_ZERO_NORMALIZED_COLUMNS).union(
        duplicate_candidates.distinct()
    )


def stage_by_fingerprint(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Stage trips like `stage_trips`, but deduplicate by fingerprint, for streams and jobs that use few columns.

    Only the columns in use are shuffled, and streaming state holds only the fingerprint. The optional `where`
    predicate on the staged columns is applied before the shuffle.
    """
    cleaned = clean_trips(raw)
    return deduplicate_trips(
        cleaned if where is None else cleaned.filter(where)
    ).selectExpr(*STAGED_COLUMNS)


def staging_view_sql(source_table: str) -> str:
    """Return the SQL for a view equivalent to `stage_trips` over the given catalog table."""
    key_hash = f"xxhash64({trim_sql('unique_key')})"
    duplicate_hashes_sql = f"SELECT hash FROM (SELECT {key_hash} AS hash FROM {source_table}) GROUP BY hash HAVING count(*) > 1"
    flagged_sql = bloom_filter_sql(source_table, key_hash, duplicate_hashes_sql)
    return f"""WITH cleaned AS (SELECT {", ".join(CLEANED_COLUMNS)}, is_caught FROM ({flagged_sql}) WHERE {_VALID_TRIP_SQL})
        SELECT {", ".join(_ZERO_NORMALIZED_COLUMNS)} FROM cleaned WHERE NOT is_caught
        UNION ALL SELECT DISTINCT {", ".join(STAGED_COLUMNS)} FROM cleaned WHERE is_caught"""


def profile_taxi_day_skew(trips: DataFrame) -> SkewProfile:
    """Return the skew profile of raw or cleaned trips by taxi and date. Raw trips are cheaper to count."""
    return SkewProfile(trips, [trim("taxi_id"), date_of(START)])


def get_latest_trip_date(raw: DataFrame) -> date | None:
    """Return the date of the latest valid trip, checking the latest partition first if the source is partitioned."""
    valid_trips = raw.filter(_VALID_TRIP_SQL)
    if "trip_date" in raw.columns:
        latest_partition_date = get_latest_date(raw, "trip_date")
        if not valid_trips.filter(
            F.col("trip_date") == date_literal(latest_partition_date)
        ).isEmpty():
            return latest_partition_date
    return get_latest_date(valid_trips, START)


def get_latest_trips(
    raw: DataFrame, months: int = ROLLING_MONTHS
) -> tuple[DataFrame, Period]:
    """Return the raw trips in the rolling period ending on the latest valid trip date, along with that period."""
    period = Period.ending(get_latest_trip_date(raw), months)
    return with_trip_date(raw).filter(period.covers("trip_date")), period


def read_staged_trips(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read the trips in `data_dir` and stage them with `stage_by_fingerprint`."""
    return stage_by_fingerprint(read_trips(spark, data_dir), where)
