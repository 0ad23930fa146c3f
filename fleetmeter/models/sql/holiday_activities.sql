WITH days AS (
    SELECT trip_date, holiday_name, active_taxi_count, total_trips, total_driver_earnings, total_revenue,
        total_miles, total_trip_hours, driver_earnings_per_trip, revenue_per_trip, trips_per_taxi
    FROM ${fleet_days}
)
SELECT trip_date, holiday_name, trip_date - 28 AS baseline_period_start, trip_date - 1 AS baseline_period_end,
    * EXCLUDE (trip_date, holiday_name),
    avg(COLUMNS('^(?:total_(.*)|(active_.*|.*_per_.*))$')) FILTER (holiday_name IS NULL) OVER four_weeks
        AS "baseline_4w_avg_daily_\1\2",
    COLUMNS('^(?:total_(.*)|(active_.*|.*_per_.*))$') / nullif(
        avg(COLUMNS('^(?:total_(.*)|(active_.*|.*_per_.*))$')) FILTER (holiday_name IS NULL) OVER four_weeks, 0
    ) - 1 AS "pct_change_\1\2"
FROM days
WINDOW four_weeks AS (ORDER BY trip_date RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY holiday_name IS NOT NULL
ORDER BY trip_date
