WITH sessions AS (
    SELECT *, session_start_timestamp::DATE AS day FROM ${work_sessions}
), period_sessions AS (
    SELECT *
    FROM sessions JOIN (SELECT max(day) AS period FROM sessions GROUP BY date_trunc('month', day))
        ON day BETWEEN period - INTERVAL 3 MONTH AND period
)
SELECT (period - INTERVAL 3 MONTH)::DATE AS period_start_date, period AS period_end_date, taxi_id, total_working_hours,
    long_shift_pct, short_break_pct, overworker_score, overworker_rank,
    count(*) OVER (PARTITION BY taxi_id ORDER BY period) AS times_listed
FROM ${scored_workloads}
WHERE is_overworker
