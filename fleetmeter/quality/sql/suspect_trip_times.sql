SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
    date_sub('second', trip_start_timestamp, trip_end_timestamp) AS clock_seconds,
    CASE
        WHEN trip_end_timestamp IS NULL THEN 'missing_end'
        WHEN trip_end_timestamp < trip_start_timestamp THEN 'end_before_start'
        WHEN abs(clock_seconds - trip_seconds) > 900 THEN 'length_mismatch'
    END AS problem
FROM ${stage_trips}
WHERE problem IS NOT NULL
