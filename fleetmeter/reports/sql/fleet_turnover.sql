WITH active AS (SELECT DISTINCT taxi_id, month FROM ${priced_trips})
SELECT month, count(*) AS active_taxis,
    CASE WHEN month > min(month) OVER ()
        THEN count(*) FILTER (NOT EXISTS (FROM active WHERE taxi_id = own.taxi_id AND month < own.month))
    END AS joined,
    count(*) FILTER (NOT EXISTS (FROM active WHERE taxi_id = own.taxi_id AND month = own.month - INTERVAL 1 MONTH))
        - coalesce(joined, active_taxis) AS returned,
    CASE WHEN month < max(month) OVER ()
        THEN count(*) FILTER (NOT EXISTS (FROM active WHERE taxi_id = own.taxi_id AND month > own.month))
    END AS last_seen,
    last_seen / active_taxis AS leaving_share
FROM active own
GROUP BY month
