WITH tied_trips AS (SELECT *, (trip_seconds, earnings) AS tie FROM ${priced_trips})
SELECT taxi_id, date_trunc('month', session_start)::DATE AS month, count(DISTINCT session_id) AS sessions,
    sum(session_duration_hours) FILTER (trip_in_session = 1) AS working_hours,
    sum(trip_seconds) / 3600 AS trip_hours, sum(earnings)::DOUBLE AS driver_earnings,
    trip_hours / working_hours AS utilization, driver_earnings / working_hours AS earnings_per_working_hour
FROM ${session_trips} JOIN ${work_sessions} USING (taxi_id, session_id)
WHERE session_duration_hours > 0
GROUP BY taxi_id, date_trunc('month', session_start)
