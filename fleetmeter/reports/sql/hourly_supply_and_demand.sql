WITH demand AS (
    SELECT date_trunc('hour', trip_start_timestamp) AS hour_start, count(*) AS started, count(DISTINCT taxi_id) AS busy
    FROM ${stage_trips}
    GROUP BY ALL
), shifts AS (
    SELECT taxi_id, unnest(generate_series(
        date_trunc('hour', session_start_timestamp), greatest(session_start_timestamp, session_end_timestamp),
        INTERVAL 1 HOUR
    )) AS hour_start
    FROM ${work_sessions}
), clock AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM demand
)
SELECT hour_start, coalesce(started, 0) AS trips, coalesce(busy, 0) AS taxis_with_trips,
    count(DISTINCT taxi_id) AS taxis_on_shift, trips / nullif(taxis_on_shift, 0) AS trips_per_taxi
FROM clock LEFT JOIN demand USING (hour_start) LEFT JOIN shifts USING (hour_start)
GROUP BY hour_start, started, busy
