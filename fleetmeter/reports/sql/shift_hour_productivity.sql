WITH tied_trips AS (
    SELECT *, earnings AS tie FROM ${priced_trips}
), timed AS (
    SELECT *, least(date_sub('hour', session_start, trip_start_timestamp), 24) AS own_hour FROM ${session_trips}
)
SELECT shift_hour::INT AS shift_hour, count(*) FILTER (own_hour = shift_hour) AS trips,
    count(DISTINCT (taxi_id, session_id)) AS sessions_reaching,
    sum(if(own_hour = shift_hour, earnings, 0))::DOUBLE AS driver_earnings,
    driver_earnings / sessions_reaching AS earnings_per_session, driver_earnings / nullif(trips, 0) AS earnings_per_trip
FROM range(25) hours(shift_hour) JOIN timed ON own_hour >= shift_hour
GROUP BY shift_hour
