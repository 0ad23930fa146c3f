SELECT holiday_date, clock::INT AS start_hour,
    count(*) FILTER (NOT is_baseline AND trip.start_hour = clock) AS trips,
    count(*) FILTER (NOT is_baseline AND trip.start_hour <= clock) AS trips_so_far,
    count(*) FILTER (is_baseline AND trip.start_hour <= clock) / nullif(baseline_days, 0) AS baseline_so_far,
    (trips_so_far - baseline_so_far) / nullif(baseline_so_far, 0) AS pct_change_so_far
FROM (SELECT *, unnest(range(24)) AS clock FROM ${holiday_dates}) JOIN ${priced_trips} trip USING (trip_date)
GROUP BY holiday_date, baseline_days, clock
