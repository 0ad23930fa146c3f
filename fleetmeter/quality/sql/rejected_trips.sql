SELECT unique_key, taxi_id, trip_start_timestamp, trip_seconds, total_charges::DOUBLE AS total_charges,
    broken[1] AS reason, len(broken)::INT AS rules_broken
FROM ${judged_trips}
WHERE len(broken) > 0
