SELECT taxi_company, count(*) AS sessions, count(DISTINCT taxi_id) AS taxis,
    sum(is_long_shift)::BIGINT AS long_shift_count, sum(is_short_break)::BIGINT AS short_break_count,
    count(DISTINCT taxi_id) FILTER (is_long_shift = 1) AS taxis_with_long_shift,
    long_shift_count / sessions AS long_shift_pct, short_break_count / sessions AS short_break_pct,
    avg(session_duration_hours) AS avg_session_hours,
    dense_rank() OVER (ORDER BY long_shift_pct DESC) AS rank_by_long_shift_pct
FROM (SELECT *, session_start_timestamp::DATE AS trip_date FROM ${work_sessions})
JOIN ${daily_metrics} USING (taxi_id, trip_date)
GROUP BY taxi_company
