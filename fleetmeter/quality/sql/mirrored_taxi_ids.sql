WITH reports AS (
    SELECT DISTINCT taxi_id, trip_date, (
        trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
        pickup_community_area, dropoff_community_area, fare, tips, tolls, extras
    ) AS ride
    FROM ${priced_trips}
)
SELECT taxi_id, mirrored_id, count(*) AS shared_rides, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM (SELECT *, min(taxi_id) OVER (PARTITION BY ride) AS mirrored_id FROM reports)
WHERE taxi_id <> mirrored_id
GROUP BY taxi_id, mirrored_id
