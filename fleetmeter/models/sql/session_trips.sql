-- The priced trips with their session. Trips equal in start and end are taken in the order of `tie`.
WITH linked AS (
    SELECT *, row_number() OVER in_order AS position, lag(trip_end_timestamp) OVER in_order AS previous_end
    FROM tied_trips
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp NULLS FIRST, tie)
), numbered AS (
    SELECT *, date_sub('minute', previous_end, trip_start_timestamp) AS break_minutes,
        count_if(coalesce(break_minutes > 240, true)) OVER (PARTITION BY taxi_id ORDER BY position)::BIGINT
            AS session_id
    FROM linked
)
SELECT *, row_number() OVER in_session AS trip_in_session,
    first(trip_start_timestamp) OVER in_session AS session_start,
    first(previous_end) OVER in_session AS rest_start
FROM numbered
WINDOW in_session AS (PARTITION BY taxi_id, session_id ORDER BY position)
