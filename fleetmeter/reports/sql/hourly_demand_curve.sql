WITH staged AS ${priced_trips}, dates AS (SELECT nullif(count(DISTINCT trip_date), 0) FROM staged)
SELECT start_hour::INT AS start_hour, count(taxi_id) AS trips, coalesce(sum(staged.revenue), 0)::DOUBLE AS revenue,
    trips / nullif(sum(trips) OVER (), 0) AS trip_share,
    trips / (FROM dates) AS avg_daily_trips,
    count(DISTINCT trip_date || taxi_id) / (FROM dates) AS avg_daily_taxis,
    avg(staged.revenue) AS revenue_per_trip
FROM range(24) hours(start_hour) LEFT JOIN staged USING (start_hour)
GROUP BY start_hour
