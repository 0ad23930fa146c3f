WITH tied_trips AS (SELECT *, unique_key AS tie FROM ${priced_trips})
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, previous_end AS previous_trip_end_timestamp,
    break_minutes / 60 AS break_hours, coalesce(break_hours > 4, true) AS is_new_session, session_id, trip_in_session
FROM ${session_trips}
