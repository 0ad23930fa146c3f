-- The raw trips with the last update of each key merged in.
WITH winners AS (
    SELECT DISTINCT ON (trip_key) *, trim(unique_key, ${white_space}) AS trip_key
    FROM trip_updates
    WHERE trip_key <> ''
    ORDER BY trip_key, received_at DESC, update_id DESC
)
SELECT * FROM taxi_trips ANTI JOIN winners ON trim(taxi_trips.unique_key, ${white_space}) = trip_key
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, received_at, is_deleted, trip_key) FROM winners WHERE NOT is_deleted
