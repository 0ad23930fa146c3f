-- The rows and summed trips of the five stored models.
SELECT model, row_count, coalesce(trips, 0)::BIGINT AS total_trips
FROM (
    SELECT 'daily_metrics' AS model, count(*) AS row_count, sum(total_trips) AS trips FROM ${daily_metrics}
    UNION ALL SELECT 'work_sessions', count(*), sum(total_trips) FROM ${work_sessions}
    UNION ALL SELECT 'top_earners', count(*), sum(total_trips) FROM ${top_earners}
    UNION ALL SELECT 'top_overworkers', count(*), sum(total_trips) FROM ${top_overworkers}
    UNION ALL SELECT 'holiday_activities', count(*), sum(total_trips) FROM ${holiday_activities}
)
