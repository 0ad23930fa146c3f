WITH paid AS (
    SELECT * REPLACE (coalesce(nullif(upper(payment_type), ''), 'UNKNOWN') AS payment_type) FROM ${priced_trips}
)
SELECT month, payment_type, count(*) AS trips, sum(paid.revenue)::DOUBLE AS revenue,
    trips / sum(trips) OVER (PARTITION BY month) AS trip_share,
    sum(paid.revenue)::DOUBLE / sum(sum(paid.revenue)) OVER (PARTITION BY month) AS revenue_share,
    avg((tips > 0)::INT) AS tipped_share, sum(tips)::DOUBLE / nullif(sum(fare), 0) AS tips_pct_of_fare
FROM paid
GROUP BY month, payment_type
