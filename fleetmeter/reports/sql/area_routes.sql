WITH trips AS (
    FROM ${priced_trips} WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
), returns AS (
    SELECT dropoff_community_area AS origin, pickup_community_area AS goal, count(*) AS back FROM trips GROUP BY ALL
)
SELECT pickup_community_area, dropoff_community_area, count(*) AS trips, coalesce(back, 0) AS return_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_community_area) AS share_of_pickups,
    median(trip_seconds::DOUBLE) AS median_seconds, avg(trip_miles) AS avg_miles, avg(earnings) AS earnings_per_trip,
    sum(earnings)::DOUBLE / (sum(trip_seconds) / 3600) AS earnings_per_trip_hour
FROM trips LEFT JOIN returns ON origin = pickup_community_area AND goal = dropoff_community_area
GROUP BY pickup_community_area, dropoff_community_area, back
