WITH tied_trips AS (SELECT *, revenue AS tie FROM ${priced_trips})
SELECT taxi_id, sum(revenue)::DOUBLE AS total_revenue,
    sum(if(trip_start_timestamp > session_start + INTERVAL 12 HOUR, revenue, 0))::DOUBLE AS over_cap_revenue,
    sum(if(is_short_break = 1 AND trip_start_timestamp < rest_start + INTERVAL 8 HOUR, revenue, 0))::DOUBLE
        AS rest_time_revenue,
    (over_cap_revenue + rest_time_revenue) / total_revenue AS share_at_stake, overworker_rank
FROM ${session_trips} JOIN ${work_sessions} USING (taxi_id, session_id) JOIN ${recent_workloads} USING (taxi_id)
WHERE session_start >= period_start_date
GROUP BY taxi_id, overworker_rank
