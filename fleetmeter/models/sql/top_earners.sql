WITH taxis AS (
    SELECT period_start_date, period_end_date, taxi_id, list(trip_date ORDER BY trip_date) AS dates,
        sum(COLUMNS('^total_(.*)')::DECIMAL(24, 6))::DOUBLE AS "\1"
    FROM ${recent_days}
    GROUP BY period_start_date, period_end_date, taxi_id
), amounts AS (
    SELECT period_start_date, period_end_date, taxi_id, dates, seconds, trips,
        fare, tips, extras, tolls, revenue, driver_earnings, miles
    FROM taxis
)
SELECT period_start_date, period_end_date, taxi_id,
    dates[1] AS first_active_date, dates[-1] AS last_active_date, len(dates) AS active_days,
    miles AS total_miles, seconds / 3600 AS total_trip_hours, trips::BIGINT AS total_trips,
    COLUMNS('^(fare|tips|revenue|driver_earnings)$') AS "total_\1",
    COLUMNS('^(fare|tips|extras|tolls|revenue|driver_earnings|miles)$') / trips AS "\1_per_trip",
    COLUMNS('^(fare|tips|revenue|driver_earnings)$') / len(dates) AS "\1_per_active_day",
    COLUMNS('^(fare|tips|extras|tolls|revenue|driver_earnings)$') / nullif(miles, 0) AS "\1_per_mile",
    tips / nullif(COLUMNS('^(fare|driver_earnings)$'), 0) AS "tips_pct_of_\1",
    dense_rank() OVER (ORDER BY -round(revenue, 9)) AS rank_by_total_revenue,
    dense_rank() OVER (ORDER BY -round(driver_earnings, 9)) AS rank_by_total_driver_earnings,
    dense_rank() OVER (ORDER BY -round(tips, 9)) AS rank_by_total_tips,
    dense_rank() OVER (ORDER BY -round(tips / trips, 9)) AS rank_by_tips_per_trip
FROM amounts
