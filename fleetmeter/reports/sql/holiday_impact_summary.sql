SELECT holiday_name, count(*) AS occurrences, count(pct_change_trips) AS compared,
    count(*) FILTER (total_trips < baseline_4w_avg_daily_trips) AS declines,
    avg(pct_change_trips) AS avg_pct_change_trips,
    avg(COLUMNS('^(pct_change_(?:active_taxi_count|driver_earnings|revenue))$')) AS "avg_\1",
    first(trip_date ORDER BY round(pct_change_trips, 9), trip_date) FILTER (pct_change_trips IS NOT NULL) AS worst_date
FROM ${holiday_activities}
GROUP BY holiday_name
