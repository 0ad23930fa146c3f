WITH days AS ${fleet_days}, calendar AS (
    SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date FROM days
)
SELECT trip_date, (trip_date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
    coalesce(COLUMNS('^(active_taxi_count|total_trips|total_revenue|total_driver_earnings)$'), 0),
    if(days.trip_date IS NULL, 0, total_miles) AS total_miles, coalesce(total_trip_hours, 0) AS total_trip_hours,
    COLUMNS('_per_')
FROM calendar LEFT JOIN days USING (trip_date)
