-- The fleet's totals and ratios on each date with trips.
SELECT *, total_revenue / total_trips AS revenue_per_trip,
    total_driver_earnings / total_trips AS driver_earnings_per_trip,
    total_trip_hours / total_trips AS hours_per_trip,
    total_trips / active_taxi_count AS trips_per_taxi
FROM (
    SELECT trip_date, is_holiday, holiday_name, count(*) AS active_taxi_count, sum(total_trips)::BIGINT AS total_trips,
        sum(COLUMNS('^total_(revenue|driver_earnings|miles)$')::DECIMAL(24, 6))::DOUBLE,
        sum(total_seconds) / 3600 AS total_trip_hours
    FROM ${daily_metrics}
    GROUP BY trip_date, is_holiday, holiday_name
)
