-- The feed's deliveries, and whether each reports a valid trip and came over a day after that began.
WITH taxi_trips AS (FROM trip_updates)
SELECT *, NOT is_deleted AND len(broken) = 0 AS is_accepted,
    received_at > trip_start_timestamp + INTERVAL 24 HOUR AS is_late
FROM ${judged_trips}
