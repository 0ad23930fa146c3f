SELECT pickup_community_area, start_hour, count(*) AS trips, avg((tips > 0)::INT) AS tipped_share,
    avg(tips) AS tips_per_trip, sum(tips)::DOUBLE / sum(fare) AS tips_pct_of_fare,
    median(tips::DOUBLE / fare) AS median_tip_rate,
    dense_rank() OVER (PARTITION BY start_hour ORDER BY -round(tips_per_trip, 9)) AS rank_in_hour
FROM ${priced_trips}
WHERE lower(payment_type) IN ('credit card', 'mobile') AND fare > 0 AND pickup_community_area IS NOT NULL
GROUP BY pickup_community_area, start_hour
