SELECT * EXCLUDE (is_overworker) FROM ${recent_workloads} WHERE is_overworker
