WITH trips AS (
    SELECT *, coalesce(trip_miles > trip_seconds / 3600 * 100, false) OR revenue > 100 + trip_seconds / 60 * 5 AS freak
    FROM ${priced_trips}
    QUALIFY trip_date >= max(trip_date) OVER () - INTERVAL 3 MONTH
)
SELECT taxi_id, count(*) FILTER (freak) AS implausible_trips, sum(revenue)::DOUBLE AS total_revenue,
    sum(if(freak, 0, revenue))::DOUBLE AS plausible_revenue,
    dense_rank() OVER (ORDER BY total_revenue DESC) AS rank_by_total_revenue,
    dense_rank() OVER (ORDER BY plausible_revenue DESC) AS rank_by_plausible_revenue,
    rank_by_plausible_revenue - rank_by_total_revenue AS ranks_gained
FROM trips
GROUP BY taxi_id
QUALIFY implausible_trips > 0
