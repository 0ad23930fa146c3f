SELECT holiday_date, taxi_id, bool_or(NOT is_baseline) AS worked,
    max(total_driver_earnings) FILTER (NOT is_baseline) AS holiday_earnings,
    count(*) FILTER (is_baseline) AS baseline_active_days,
    avg(total_driver_earnings::DECIMAL(24, 6)) FILTER (is_baseline) AS baseline_daily_earnings,
    holiday_earnings / nullif(baseline_daily_earnings, 0) - 1 AS pct_change_earnings
FROM ${holiday_dates} JOIN ${daily_metrics} USING (trip_date)
GROUP BY holiday_date, taxi_id
