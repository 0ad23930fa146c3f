WITH trips AS (
    SELECT taxi_id IN (SELECT taxi_id FROM ${efficient_earners} WHERE segment = 'efficient') AS efficient, earnings,
        pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area, start_hour::BIGINT AS start_hour
    FROM ${priced_trips}
    QUALIFY trip_date >= max(trip_date) OVER () - INTERVAL 3 MONTH
)
SELECT dimension, value, count(*) FILTER (efficient) AS efficient_trips, count(*) FILTER (NOT efficient) AS other_trips,
    efficient_trips / nullif(sum(efficient_trips) OVER (PARTITION BY dimension), 0) AS efficient_share,
    other_trips / nullif(sum(other_trips) OVER (PARTITION BY dimension), 0) AS other_share,
    efficient_share / nullif(other_share, 0) AS lift,
    avg(earnings) FILTER (efficient) AS efficient_earnings_per_trip,
    avg(earnings) FILTER (NOT efficient) AS other_earnings_per_trip
FROM trips UNPIVOT (value FOR dimension IN (pickup_area, dropoff_area, start_hour))
GROUP BY dimension, value
