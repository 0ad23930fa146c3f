SELECT taxi_id, min(trip_date) AS start_date, max(trip_date) AS end_date, count(*) AS days,
    sum(total_trips)::BIGINT AS total_trips, sum(total_driver_earnings) AS total_driver_earnings,
    start_date - lag(end_date) OVER (PARTITION BY taxi_id ORDER BY island) - 1 AS days_off_before,
    end_date = max(end_date) OVER () AS is_current
FROM (
    SELECT *, trip_date - row_number() OVER (PARTITION BY taxi_id ORDER BY trip_date)::INT AS island
    FROM ${daily_metrics}
)
GROUP BY taxi_id, island
