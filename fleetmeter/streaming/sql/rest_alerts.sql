WITH sessions AS ${work_sessions}
SELECT taxi_id, session_start_timestamp, 'short_break' AS alert, session_start_timestamp AS alert_timestamp,
    break_before_session_hours AS hours
FROM sessions
WHERE is_short_break = 1
UNION ALL
SELECT taxi_id, session_start_timestamp, 'long_shift', session_start_timestamp + INTERVAL 721 MINUTE,
    session_duration_hours
FROM sessions
WHERE is_long_shift = 1
