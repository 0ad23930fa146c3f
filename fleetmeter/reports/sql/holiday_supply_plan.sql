WITH days AS ${fleet_days}, recent AS (
    SELECT max(trip_date) AS today, avg(total_trips) FILTER (is_holiday = 0) AS recent_daily_trips,
        avg(active_taxi_count) FILTER (is_holiday = 0) AS recent_daily_taxis
    FROM days
    WHERE trip_date > (SELECT max(trip_date) - 28 FROM days)
)
SELECT holiday_date, holiday_name, count(pct_change_trips) AS past_occurrences, recent_daily_trips, recent_daily_taxis,
    recent_daily_trips * (1 + avg(pct_change_trips)) AS expected_trips,
    recent_daily_taxis * (1 + avg(pct_change_active_taxi_count)) AS expected_taxis
FROM ${holiday_calendar} JOIN recent ON holiday_date > today LEFT JOIN ${holiday_activities} USING (holiday_name)
GROUP BY holiday_date, holiday_name, recent_daily_trips, recent_daily_taxis
