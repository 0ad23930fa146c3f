SELECT holiday_date, pickup_community_area, count(*) FILTER (NOT is_baseline) AS trips,
    count(*) FILTER (is_baseline) / nullif(baseline_days, 0) AS baseline_daily_trips,
    trips / nullif(baseline_daily_trips, 0) - 1 AS pct_change_trips,
    avg(revenue) FILTER (NOT is_baseline) AS revenue_per_trip,
    avg(revenue) FILTER (is_baseline) AS baseline_revenue_per_trip
FROM ${holiday_dates} JOIN ${priced_trips} USING (trip_date)
WHERE pickup_community_area IS NOT NULL
GROUP BY holiday_date, baseline_days, pickup_community_area
