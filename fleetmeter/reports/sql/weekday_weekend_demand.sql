WITH kinds AS (
    SELECT date_trunc('month', trip_date)::DATE AS month,
        if(day_of_week IN ('Saturday', 'Sunday'), 'weekend', 'weekday') AS day_type,
        count(DISTINCT trip_date) AS days, sum(total_trips)::BIGINT AS trips, sum(total_revenue) AS revenue,
        count(*) AS taxi_days
    FROM ${daily_metrics}
    WHERE is_holiday = 0
    GROUP BY ALL
)
SELECT month, day_type, days, trips AS total_trips, revenue AS total_revenue, trips / days AS avg_daily_trips,
    taxi_days / days AS avg_daily_taxis, revenue / trips AS revenue_per_trip,
    avg_daily_trips / max(avg_daily_trips) FILTER (day_type = 'weekday') OVER (PARTITION BY month) AS ratio_to_weekday
FROM kinds
