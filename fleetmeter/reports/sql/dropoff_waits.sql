WITH linked AS (
    SELECT *, date_sub('minute', trip_end_timestamp, lead(trip_start_timestamp) OVER in_order) AS wait,
        lead(earnings) OVER in_order AS next_earnings, lead(pickup_community_area) OVER in_order AS next_area
    FROM ${priced_trips}
    WINDOW in_order AS (
        PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp NULLS FIRST, unique_key, earnings,
            dropoff_community_area NULLS FIRST, pickup_community_area NULLS FIRST
    )
), dropoffs AS (
    SELECT *, wait BETWEEN 0 AND 240 AS is_followed
    FROM linked WHERE trip_end_timestamp IS NOT NULL AND dropoff_community_area IS NOT NULL
)
SELECT dropoff_community_area, hour(trip_end_timestamp)::INT AS dropoff_hour, count(*) AS dropoffs,
    count(*) FILTER (wait IS NULL OR wait > 240) AS session_ends,
    count(*) FILTER (wait < 0) AS overlapped,
    count(*) FILTER (is_followed) AS followed,
    avg(wait) FILTER (is_followed) AS avg_wait_minutes,
    median(wait) FILTER (is_followed) AS median_wait_minutes,
    avg(next_earnings) FILTER (is_followed) AS next_trip_earnings,
    avg((next_area IS NOT DISTINCT FROM dropoff_community_area)::INT) FILTER (is_followed) AS same_area_share
FROM dropoffs
GROUP BY ALL
