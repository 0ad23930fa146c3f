-- The raw trips with the list of staging rules that each breaks.
SELECT *, list_filter([
    CASE WHEN coalesce(trim(unique_key, ${white_space}), '') = '' THEN 'missing_key' END,
    CASE WHEN coalesce(trim(taxi_id, ${white_space}), '') = '' THEN 'missing_taxi' END,
    CASE WHEN trip_start_timestamp IS NULL THEN 'missing_start' END,
    CASE WHEN coalesce(trip_seconds, 0) <= 30 THEN 'too_short' END,
    CASE WHEN total_charges <= 0 THEN 'no_charges' END
], lambda reason: reason IS NOT NULL) AS broken
FROM (
    SELECT *,
        coalesce(fare, 0)::DECIMAL(24, 6) + coalesce(tips, 0)::DECIMAL(24, 6)
        + coalesce(tolls, 0)::DECIMAL(24, 6) + coalesce(extras, 0)::DECIMAL(24, 6) AS total_charges
    FROM taxi_trips
)
