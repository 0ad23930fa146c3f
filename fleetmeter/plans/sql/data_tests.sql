WITH cells AS (
    SELECT 'stage_trips' AS model, *
    FROM (SELECT COLUMNS('^(unique_key|taxi_id|trip_start_timestamp|trip_seconds)$')::VARCHAR FROM ${stage_trips})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'daily_metrics', *
    FROM (SELECT COLUMNS('^(taxi_id|trip_date)$')::VARCHAR FROM ${daily_metrics})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'work_sessions', *
    FROM (SELECT COLUMNS('_(id|timestamp)$')::VARCHAR FROM ${work_sessions})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'top_earners', 'taxi_id', taxi_id FROM ${top_earners}
    UNION ALL
    SELECT 'top_overworkers', 'taxi_id', taxi_id FROM ${top_overworkers}
    UNION ALL
    SELECT 'holiday_activities', *
    FROM (SELECT COLUMNS('^(trip_date|holiday_name)$')::VARCHAR FROM ${holiday_activities})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), violations AS (
    SELECT model, column_name, 'not_null' AS test FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT model, column_name, 'unique' FROM cells GROUP BY model, column_name, cell HAVING count(cell) > 1
), declared AS (
    SELECT model, unnest(names) AS column_name, test FROM (VALUES
        ('stage_trips', 'not_null', ['unique_key', 'taxi_id', 'trip_start_timestamp', 'trip_seconds']),
        ('stage_trips', 'unique', ['unique_key']),
        ('daily_metrics', 'not_null', ['taxi_id', 'trip_date']),
        ('work_sessions', 'not_null', ['taxi_id', 'session_id', 'session_start_timestamp', 'session_end_timestamp']),
        ('top_earners', 'not_null', ['taxi_id']),
        ('top_earners', 'unique', ['taxi_id']),
        ('top_overworkers', 'not_null', ['taxi_id']),
        ('top_overworkers', 'unique', ['taxi_id']),
        ('holiday_activities', 'not_null', ['trip_date', 'holiday_name']),
        ('holiday_activities', 'unique', ['trip_date'])
    ) tests(model, test, names)
)
SELECT model, column_name, test, count(violations.test) AS failures, failures = 0 AS passed
FROM declared LEFT JOIN violations USING (model, column_name, test)
GROUP BY model, column_name, test
