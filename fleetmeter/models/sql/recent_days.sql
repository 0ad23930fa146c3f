-- The daily metrics of the latest three months.
SELECT *, max(trip_date) OVER () AS period_end_date, (period_end_date - INTERVAL 3 MONTH)::DATE AS period_start_date
FROM ${daily_metrics}
QUALIFY trip_date >= period_start_date
