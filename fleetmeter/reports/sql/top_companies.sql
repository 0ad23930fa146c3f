WITH trips AS ${priced_trips}
SELECT taxi_company, count(DISTINCT taxi_id) AS taxis, count(DISTINCT (taxi_id, trip_date)) AS taxi_days,
    count(*) AS total_trips, sum(revenue)::DOUBLE AS total_revenue, sum(earnings)::DOUBLE AS total_driver_earnings,
    total_driver_earnings / taxi_days AS earnings_per_taxi_day,
    total_revenue / (SELECT sum(revenue) FROM trips) AS revenue_share,
    dense_rank() OVER (ORDER BY -sum(revenue)) AS rank_by_revenue,
    dense_rank() OVER (ORDER BY -count(*)) AS rank_by_trips
FROM trips
WHERE taxi_company IS NOT NULL
GROUP BY taxi_company
