WITH settings(gap_hours, long_shift_hours) AS (
    VALUES (3, 9), (3, 12), (4, 9), (4, 12)
), judged AS (
    SELECT *, [gap_hours, long_shift_hours] AS period,
        coalesce(session_duration_hours > long_shift_hours, false)::INT AS is_long_shift
    FROM settings JOIN ${sessions_by_gap} USING (gap_hours)
), period_sessions AS (
    FROM judged
    QUALIFY session_start_timestamp >= max(session_start_timestamp::DATE) OVER (PARTITION BY period) - INTERVAL 3 MONTH
), listed AS (
    SELECT period, overworker_rank <= 100 AS is_top,
        bool_or(is_top AND period = [4, 12]) OVER (PARTITION BY taxi_id) AS is_standard_top
    FROM ${scored_workloads}
    WHERE is_overworker
)
SELECT gap_hours, long_shift_hours,
    (SELECT count(*) FROM judged WHERE period = own) AS sessions,
    (SELECT count(*) FROM judged WHERE period = own AND is_long_shift = 1) AS long_shifts,
    (SELECT count(*) FROM judged WHERE period = own AND is_short_break = 1) AS short_breaks,
    (SELECT count(*) FROM listed WHERE period = own) AS overworkers,
    (SELECT count(*) FROM listed WHERE period = own AND is_top) AS top_100,
    (SELECT count(*) FROM listed WHERE period = own AND is_top AND is_standard_top) AS shared_top_100
FROM (SELECT *, [gap_hours, long_shift_hours] AS own FROM settings)
