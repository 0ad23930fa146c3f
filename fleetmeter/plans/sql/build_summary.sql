WITH sizes AS (
    SELECT model, if(model IN ('daily_metrics', 'work_sessions'), 'intermediate', 'marts') AS layer, row_count
    FROM ${table_sizes}
    UNION ALL SELECT 'holidays', 'seeds', count(*) FROM holidays
    UNION ALL SELECT 'stage_trips', 'staging', count(*) FROM ${stage_trips}
)
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS materialization, row_count,
    count(test) AS tests_run, count(test) FILTER (NOT passed) AS tests_failed
FROM sizes LEFT JOIN ${data_tests} USING (model)
GROUP BY model, layer, row_count
