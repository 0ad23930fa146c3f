-- The staged trips with exact amounts, their two sums, and the date, month and hour of the start.
SELECT *, fare + tips AS earnings, earnings + tolls + extras AS revenue,
    trip_start_timestamp::DATE AS trip_date,
    date_trunc('month', trip_start_timestamp)::DATE AS month,
    hour(trip_start_timestamp)::INT AS start_hour
FROM (
    SELECT * EXCLUDE (fare, tips, tolls, extras), COLUMNS('^(fare|tips|tolls|extras)$')::DECIMAL(24, 6)
    FROM ${stage_trips}
)
