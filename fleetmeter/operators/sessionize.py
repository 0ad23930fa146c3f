"""Skew-tolerant sessionization of taxi trips that never sorts a taxi's full history in a single task.

A trip starts a session if its break (whole minutes since the end of the immediately preceding trip) is unknown
or exceeds the gap threshold. A window per taxi would be skewed, as one id may hold a third of all trips. Instead:

1. Each taxi's trips are sorted within time *slices*: one per day, more on skewed days. This is their only shuffle.
2. Each slice is split into *parts* (partial sessions) at the session boundaries within it. Part 0 starts with the
   slice and may continue an earlier session; every other part starts a new one.
3. Only a slice's first and last parts can belong to a session that spans slices, so only those two go through a
   per-taxi window, which links them to adjacent parts and counts the preceding sessions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmeter.functions.clock import whole_minutes_sql
from fleetmeter.functions.numbers import exact_sum
from fleetmeter.operators.copies import deduplicate_trips, is_duplicate_of_previous
from fleetmeter.operators.crowding import SlicePlan, with_range_slices
from fleetmeter.sources.schemas import END, START

_SLICE_KEYS = ["taxi_id", "trip_date", "slice"]
_HASH_COLUMNS = ("key_hash", "content_hash")


def _is_session_start_sql(gap_minutes: int) -> str:
    return f"(previous_end IS NULL OR {whole_minutes_sql('previous_end', START)} > {gap_minutes})"


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _build_aggregates(
    agg_exprs: Mapping[str, str], sum_columns: Sequence[str]
) -> list[Column]:
    return [
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        *(exact_sum(column).alias(column) for column in sum_columns),
    ]


class TripSequence:
    """Cleaned, deduplicated trips, ordered per taxi by start, end (nulls first) and any `tie_breakers`.

    `slice_plan` must split taxi-days by the trips' start time of day. The `trips` attribute is partitioned
    by slice, so aggregating it per taxi and day needs no further large shuffle.
    """

    def __init__(
        self, trips: DataFrame, slice_plan: SlicePlan, tie_breakers: Sequence[str] = ()
    ):
        sort_columns = [START, END, *tie_breakers, *_HASH_COLUMNS]
        if slice_plan.is_even:
            sliced = trips.withColumn("slice", slice_plan.number)
        else:
            sliced = with_range_slices(
                deduplicate_trips(trips), sort_columns, slice_plan
            )
        self._order = Window.partitionBy(*_SLICE_KEYS).orderBy(*sort_columns)
        self.trips = sliced.withColumns(
            {
                "is_copy": is_duplicate_of_previous(self._order, *_HASH_COLUMNS),
                "previous_end": F.lag(END).over(self._order),
            }
        ).filter("is_copy IS NOT TRUE")

    def parts(self, gap_minutes: int, sum_columns: Sequence[str] = ()) -> DataFrame:
        """Return the partial sessions within each slice, with the totals of `sum_columns`.

        A taxi-day's parts are independent of other days, so a stored copy can be refreshed one taxi-day at a time.
        """
        return _summarize_parts(self._cut(gap_minutes), sum_columns)

    def with_sessions(self, gap_minutes: int) -> DataFrame:
        """Return every trip with previous_end, session_id, trip_in_session, session_start and rest_start.

        rest_start is the trip end from which the break before the session is measured.
        """
        # Spark would infer this filter for only one side of the join, which would prevent shuffle reuse.
        trips_with_parts = self._cut(gap_minutes).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in _SLICE_KEYS)
        )
        session_window = _cumulative_window(
            Window.partitionBy("taxi_id", "lane", "number").orderBy(
                "trip_date", "slice", "part"
            )
        )
        # Positions are relative to the current slice, so a session start in an earlier slice has a position below 1.
        inherited_start = F.struct(
            F.first(START).over(session_window).alias(START),
            F.first("previous_end").over(session_window).alias("previous_end"),
            (F.col("trips") - F.sum("trips").over(session_window) + 1).alias(
                "position"
            ),
        )
        first_parts = (
            _assign_session_keys(_summarize_parts(trips_with_parts, ()), gap_minutes)
            .select(
                *_SLICE_KEYS,
                "part",
                "number",
                F.col("previous_end").alias("end_before"),
                inherited_start.alias("inherited"),
            )
            .filter("part = 0")
            .drop("part")
        )
        latest_session_start = F.expr(
            f"last(IF(opens, struct({START}, previous_end, position), NULL), true)"
        )
        # The trips are already partitioned and sorted by slice, so a sort-merge join shuffles only the other side.
        return (
            trips_with_parts.withColumn(
                "opening", latest_session_start.over(_cumulative_window(self._order))
            )
            .join(first_parts.hint("merge"), _SLICE_KEYS)
            .withColumn("opening", F.coalesce("opening", "inherited"))
            .withColumns(
                {
                    "previous_end": F.expr(
                        "IF(position = 1, end_before, previous_end)"
                    ),
                    "session_id": F.expr("number + part"),
                    "trip_in_session": F.expr("position - opening.position + 1"),
                    "session_start": F.col(f"opening.{START}"),
                    "rest_start": F.col("opening.previous_end"),
                }
            )
        )

    def with_next(self, *columns: str) -> DataFrame:
        """Add a `next` struct with the given columns of the taxi's next trip, or null for its last trip."""
        trips = self.trips.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in _SLICE_KEYS)
        )
        trip_struct = F.struct(*columns)
        taxi_window = Window.partitionBy("taxi_id").orderBy("trip_date", "slice")
        next_slice_starts = trips.filter(F.isnull("is_copy")).select(
            *_SLICE_KEYS, F.lead(trip_struct).over(taxi_window).alias("opener")
        )
        return (
            trips.withColumn("next", F.lead(trip_struct).over(self._order))
            .join(next_slice_starts.hint("merge"), _SLICE_KEYS)
            .withColumn("next", F.coalesce("next", "opener"))
        )

    def _cut(self, gap_minutes: int) -> DataFrame:
        """Assign each trip its position and part within its slice. Only a slice's first trip has a null is_copy."""
        session_start_sql = (
            f"is_copy IS NOT NULL AND {_is_session_start_sql(gap_minutes)} AS opens"
        )
        return self.trips.selectExpr("*", session_start_sql).withColumns(
            {
                "position": F.row_number().over(self._order).cast("long"),
                "part": F.count_if("opens").over(_cumulative_window(self._order)),
            }
        )


def _summarize_parts(
    trips_with_parts: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    agg_exprs = {
        START: f"min({START})",
        END: f"max({END})",
        "trips": "count(*)",
        "previous_end": "min_by(previous_end, position)",
        "closing_end": f"max_by({END}, position)",
    }
    return (
        trips_with_parts.groupBy(*_SLICE_KEYS, "part")
        .agg(*_build_aggregates(agg_exprs, sum_columns))
        .selectExpr(
            "*",
            f"part NOT IN (0, max(part) OVER (PARTITION BY {', '.join(_SLICE_KEYS)})) AS is_inner",
        )
    )


def _assign_session_keys(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Add the opens, lane and number columns; (lane, number) identifies a session within a taxi.

    The first and last parts of a taxi's slices share the null lane, where number is the session id. Inner parts
    are already complete sessions and pass through in one lane per slice, which avoids a second pass over the trips.
    """
    lane_window = Window.partitionBy("taxi_id", "lane").orderBy(
        "trip_date", "slice", "part"
    )
    previous_end = F.when(
        F.col("part") == 0, F.lag("closing_end").over(lane_window)
    ).otherwise(F.col("previous_end"))
    return (
        parts.selectExpr("*", "IF(is_inner, xxhash64(trip_date, slice), NULL) AS lane")
        .withColumn("previous_end", previous_end)
        .selectExpr("*", f"{_is_session_start_sql(gap_minutes)} AS opens")
        .withColumn(
            "number",
            F.expr("sum(IF(part = 0, int(opens), part))").over(
                _cumulative_window(lane_window)
            ),
        )
    )


def merge_parts(
    parts: DataFrame, gap_minutes: int, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge partial sessions into one row per session, with its id, start, end, trip count and rest_start.

    `parts` must include all parts of each taxi it covers. Computing the ids takes one more shuffle of the
    sessions, which Spark optimizes away if they are unused.
    """
    agg_exprs = {
        START: f"min({START})",
        END: f"max({END})",
        "trips": "sum(trips)",
        "rest_start": "max(previous_end) FILTER (WHERE opens)",
        **{
            name: f"max({name}) FILTER (WHERE opens)"
            for name in ("trip_date", "slice", "part")
        },
    }
    base_session_id_sql = f"max(IF(lane IS NULL, number - part, NULL)) OVER (PARTITION BY {', '.join(_SLICE_KEYS)})"
    return (
        _assign_session_keys(parts, gap_minutes)
        .groupBy("taxi_id", "lane", "number")
        .agg(*_build_aggregates(agg_exprs, sum_columns))
        .selectExpr(
            "taxi_id",
            f"{base_session_id_sql} + part AS session_id",
            START,
            END,
            "trips",
            "rest_start",
            *sum_columns,
        )
    )
