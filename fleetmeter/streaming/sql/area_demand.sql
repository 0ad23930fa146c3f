SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pickup_community_area,
    count(DISTINCT trim(unique_key, ${white_space})) AS trips, count(DISTINCT trim(taxi_id, ${white_space})) AS taxis
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${judged_messages}
    WHERE is_accepted AND NOT is_late AND pickup_community_area IS NOT NULL
)
GROUP BY window_start, pickup_community_area
