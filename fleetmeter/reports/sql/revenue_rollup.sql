SELECT ['month_company', 'month', 'company', 'all'][grouping(month, taxi_company) + 1] AS level, month, taxi_company,
    count(DISTINCT taxi_id) AS taxis, count(*) AS taxi_days, sum(daily.total_trips)::BIGINT AS total_trips,
    sum(COLUMNS('^total_(revenue|driver_earnings|tips)$')),
    sum(daily.total_revenue) / sum(daily.total_trips) AS revenue_per_trip
FROM (SELECT *, date_trunc('month', trip_date)::DATE AS month FROM ${daily_metrics}) daily
GROUP BY CUBE (month, taxi_company)
HAVING count(*) > 0
