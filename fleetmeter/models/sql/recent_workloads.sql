-- The workloads of the latest three months.
WITH period_sessions AS (
    SELECT *, max(session_start_timestamp::DATE) OVER () AS period
    FROM ${work_sessions}
    QUALIFY session_start_timestamp >= period - INTERVAL 3 MONTH
)
SELECT (period - INTERVAL 3 MONTH)::DATE AS period_start_date, period AS period_end_date, * EXCLUDE (period)
FROM ${scored_workloads}
