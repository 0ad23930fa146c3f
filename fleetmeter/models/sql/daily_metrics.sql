WITH days AS (
    SELECT taxi_id, trip_date, dayname(trip_date) AS day_of_week,
        (holiday_name IS NOT NULL)::INT AS is_holiday, holiday_name,
        min(taxi_company) AS taxi_company,
        count(DISTINCT unique_key) AS total_trips,
        sum(trip_miles::DECIMAL(24, 6))::DOUBLE AS total_miles, max(trip_miles) AS max_trip_miles,
        sum(trip_seconds)::BIGINT AS total_seconds, max(trip_seconds) AS max_trip_seconds,
        min(trip_start_timestamp) AS first_trip_start_datetime, max(trip_end_timestamp) AS last_trip_end_datetime,
        sum(revenue)::DOUBLE AS total_revenue, sum(earnings)::DOUBLE AS total_driver_earnings,
        sum(COLUMNS('^(fare|tips|tolls|extras)$'))::DOUBLE AS "total_\1"
    FROM ${priced_trips} LEFT JOIN ${holiday_calendar} ON holiday_date = trip_date
    GROUP BY taxi_id, trip_date, holiday_name
)
SELECT *,
    COLUMNS('^total_(revenue|driver_earnings|fare|tips|tolls|extras)$') / total_trips AS "\1_per_trip",
    total_seconds / total_trips AS seconds_per_trip,
    total_miles / total_trips AS miles_per_trip
FROM days
