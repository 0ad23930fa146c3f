WITH dates AS (
    SELECT DISTINCT trip_date FROM ${priced_trips}
), lookback AS (
    SELECT *, day IN (SELECT holiday_date FROM holidays) AS is_listed, day IN (FROM dates) AS is_driven
    FROM (SELECT *, holiday_date - unnest(range(1, 29))::INT AS day FROM ${holiday_calendar})
    WHERE holiday_date >= ANY (FROM dates) AND holiday_date <= ANY (FROM dates)
)
SELECT holiday_date, holiday_name, holiday_date IN (FROM dates) AS has_trips,
    count(*) FILTER (is_driven AND NOT is_listed) AS baseline_days,
    count(*) FILTER (is_listed) AS other_holidays,
    28 - baseline_days - other_holidays AS days_without_trips,
    count(*) FILTER (is_driven AND NOT is_listed AND isodow(day) > 5) AS baseline_weekend_days
FROM lookback
GROUP BY holiday_date, holiday_name
