SELECT period_start_date, period_end_date, taxi_id, overworker_rank, overworker_score, total_working_hours,
    long_shift_pct, short_break_pct, avg_break_hours, trips_per_session, working_hours_per_session
FROM ${top_overworkers}
WHERE overworker_rank <= 100
