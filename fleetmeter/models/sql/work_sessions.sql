SELECT * EXCLUDE (gap_hours), coalesce(session_duration_hours > 12, false)::INT AS is_long_shift
FROM ${sessions_by_gap}
WHERE gap_hours = 4
