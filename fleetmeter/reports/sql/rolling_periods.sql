WITH dated AS (
    SELECT 'daily_metrics' AS model, taxi_id, trip_date AS day FROM ${daily_metrics}
    UNION ALL
    SELECT 'work_sessions', taxi_id, session_start_timestamp::DATE FROM ${work_sessions}
), periods AS (
    SELECT model, unnest([1, 3, 6, 12]) AS months_back, max(day) AS period_end_date
    FROM unnest(['daily_metrics', 'work_sessions']) models(model) LEFT JOIN dated USING (model)
    GROUP BY model
)
SELECT model, months_back, (period_end_date - to_months(months_back))::DATE AS period_start_date, period_end_date,
    count(*) FILTER (day >= period_end_date - to_months(months_back)) AS row_count,
    count(DISTINCT taxi_id) FILTER (day >= period_end_date - to_months(months_back)) AS taxi_count
FROM periods LEFT JOIN dated USING (model)
GROUP BY model, months_back, period_end_date
