SELECT taxi_id, total_sessions, total_working_hours, working_hours_per_session, long_shift_pct, short_break_pct,
    total_working_hours_percentile, is_overworker
FROM ${recent_workloads}
