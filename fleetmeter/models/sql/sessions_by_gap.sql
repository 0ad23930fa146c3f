-- The sessions for a gap of 3 and of 4 hours. Each trip joins the latest opening trip at or before it.
WITH linked AS (
    SELECT taxi_id, trip_start_timestamp AS began, trip_end_timestamp AS ended, unnest([3, 4]) AS gap_hours,
        row_number() OVER in_order AS position,
        date_sub('minute', lag(trip_end_timestamp) OVER in_order, trip_start_timestamp) / 60 AS rest
    FROM ${stage_trips}
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp NULLS FIRST)
), openings AS (
    SELECT *, row_number() OVER (PARTITION BY gap_hours, taxi_id ORDER BY position) AS session_id
    FROM linked
    WHERE rest IS NULL OR rest > gap_hours
)
SELECT gap_hours, taxi_id, session_id,
    opening.began AS session_start_timestamp,
    max(trip.ended) AS session_end_timestamp,
    count(*) AS total_trips,
    date_sub('minute', opening.began, max(trip.ended)) / 60 AS session_duration_hours,
    opening.rest AS break_before_session_hours,
    coalesce(opening.rest < 8, false)::INT AS is_short_break
FROM linked trip ASOF JOIN openings opening USING (gap_hours, taxi_id, position)
GROUP BY gap_hours, taxi_id, session_id, opening.began, opening.rest
