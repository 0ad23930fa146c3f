WITH banded AS (
    SELECT trip_date, fare, CASE
        WHEN coalesce(trip_miles, 0) <= 0 THEN 'unknown'
        WHEN trip_miles < 2 THEN 'short'
        WHEN trip_miles < 10 THEN 'medium'
        ELSE 'long'
    END AS distance_band
    FROM ${priced_trips}
)
SELECT holiday_date, distance_band, count(fare) FILTER (NOT is_baseline) AS trips,
    count(fare) FILTER (is_baseline) AS baseline_trips,
    trips / sum(trips) OVER (PARTITION BY holiday_date) AS share,
    baseline_trips / nullif(sum(baseline_trips) OVER (PARTITION BY holiday_date), 0) AS baseline_share,
    avg(fare) FILTER (NOT is_baseline) AS fare_per_trip, avg(fare) FILTER (is_baseline) AS baseline_fare_per_trip
FROM (SELECT *, unnest(['unknown', 'short', 'medium', 'long']) AS distance_band FROM ${holiday_dates})
LEFT JOIN banded USING (trip_date, distance_band)
GROUP BY holiday_date, distance_band
