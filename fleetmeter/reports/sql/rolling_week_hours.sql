WITH sessions AS (
    SELECT *, session_start_timestamp::DATE AS day, greatest(round(session_duration_hours * 60), 0) AS minutes
    FROM ${work_sessions}
)
SELECT taxi_id, work_date, sum(minutes) FILTER (day = work_date) / 60 AS day_hours, sum(minutes) / 60 AS week_hours,
    count(DISTINCT day) AS week_days,
    sum(is_long_shift)::BIGINT AS week_long_shifts, sum(is_short_break)::BIGINT AS week_short_breaks,
    row_number() OVER (PARTITION BY taxi_id ORDER BY sum(minutes) DESC, work_date) = 1 AS is_peak_week
FROM (SELECT DISTINCT taxi_id, day AS work_date FROM sessions) JOIN sessions USING (taxi_id)
WHERE work_date - day BETWEEN 0 AND 6
GROUP BY taxi_id, work_date
