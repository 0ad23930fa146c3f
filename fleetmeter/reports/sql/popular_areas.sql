WITH trips AS ${priced_trips}, starts AS (
    SELECT pickup_community_area AS community_area, count(*) AS started, sum(revenue) AS revenue FROM trips GROUP BY ALL
), ends AS (
    SELECT dropoff_community_area AS community_area, count(*) AS ended FROM trips GROUP BY ALL
)
SELECT community_area, area_name, district, coalesce(started, 0) AS pickups, coalesce(ended, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow, coalesce(revenue, 0)::DOUBLE AS pickup_revenue,
    pickups / nullif(sum(pickups) OVER (), 0) AS pickup_share,
    dense_rank() OVER (ORDER BY pickups DESC) AS rank_by_pickups
FROM community_areas FULL JOIN starts USING (community_area) FULL JOIN ends USING (community_area)
WHERE community_area IS NOT NULL
