"""Work sessions: each taxi's working periods, inferred by sessionizing its trips."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.clock import fraction_of_day, whole_minutes_sql
from fleetmeter.functions.numbers import row_total
from fleetmeter.models.staging import (
    EARNINGS_COLUMNS,
    REVENUE_COLUMNS,
    clean_trips,
    profile_taxi_day_skew,
)
from fleetmeter.operators.crowding import SkewProfile, SlicePlan
from fleetmeter.operators.sessionize import TripSequence, merge_parts
from fleetmeter.sources.schemas import END, START
from fleetmeter.sources.tables import read_trips

SESSION_START = "session_start_timestamp"


@dataclass(frozen=True)
class ShiftRules:
    """Thresholds, in hours, for session boundaries and fatigue flags. All three are exclusive."""

    gap_hours: int = 4
    long_shift_hours: int = 12
    short_break_hours: int = 8

    @property
    def gap_minutes(self) -> int:
        """The maximum gap between trips, in minutes, that does not start a new session."""
        return self.gap_hours * 60


DEFAULT_SHIFT_RULES = ShiftRules()


def plan_time_slices(trips: DataFrame, census: SkewProfile | None = None) -> SlicePlan:
    """Plan how to split the skewed taxi-days of raw or cleaned trips into equal time intervals."""
    return (census or profile_taxi_day_skew(trips)).plan_slices(fraction_of_day(START))


def build_trip_sequence(
    raw: DataFrame, *tie_breakers: str, census: SkewProfile | None = None
) -> TripSequence:
    """Build the chronological sequence of staged trips, with revenue and earnings columns.

    The `tie_breakers` columns order a taxi's trips that have the same start and end timestamps.
    """
    trips = clean_trips(raw).withColumns(
        {
            "revenue": row_total(*REVENUE_COLUMNS),
            "earnings": row_total(*EARNINGS_COLUMNS),
        }
    )
    return TripSequence(trips, plan_time_slices(raw, census), tie_breakers)


def derive_session_columns(
    sessions: DataFrame, rules: ShiftRules, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Project rows in the `merge_parts` output schema to the session model's columns, keeping `sum_columns`."""
    return sessions.selectExpr(
        "taxi_id",
        "session_id",
        f"{START} AS {SESSION_START}",
        f"{END} AS session_end_timestamp",
        "trips AS total_trips",
        *sum_columns,
        f"{whole_minutes_sql(START, END)} / 60 AS session_duration_hours",
        f"{whole_minutes_sql('rest_start', START)} / 60 AS break_before_session_hours",
    ).selectExpr(
        "*",
        f"IF(break_before_session_hours < {rules.short_break_hours}, 1, 0) AS is_short_break",
        f"IF(session_duration_hours > {rules.long_shift_hours}, 1, 0) AS is_long_shift",
    )


def build_sessions_from_parts(
    partial_sessions: DataFrame, rules: ShiftRules, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge partial sessions, summing `sum_columns`. The input must include all partial sessions of each taxi."""
    return derive_session_columns(
        merge_parts(partial_sessions, rules.gap_minutes, sum_columns),
        rules,
        sum_columns,
    )


def sessionize_trips(
    trips: TripSequence,
    rules: ShiftRules = DEFAULT_SHIFT_RULES,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Group a trip sequence into sessions, summing `sum_columns` per session."""
    return build_sessions_from_parts(
        trips.parts(rules.gap_minutes, sum_columns), rules, sum_columns
    )


def work_sessions(
    raw: DataFrame,
    rules: ShiftRules = DEFAULT_SHIFT_RULES,
    census: SkewProfile | None = None,
) -> DataFrame:
    """Return one row per taxi and session of staged trips, numbered from 1, with duration, break and fatigue flags.

    The break is measured from the end of the previous trip, not the running maximum end time. If that end is
    null, the break is unknown and a new session starts. Overlapping trips stay in the same session.
    """
    return sessionize_trips(build_trip_sequence(raw, census=census), rules)


def read_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `work_sessions` from the trips in `data_dir`."""
    return work_sessions(read_trips(spark, data_dir))
