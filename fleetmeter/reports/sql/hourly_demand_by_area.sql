SELECT pickup_community_area, start_hour, area_name, count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
    sum(revenue)::DOUBLE AS revenue,
    trips / sum(trips) OVER (PARTITION BY pickup_community_area) AS share_of_area,
    trips / sum(trips) OVER (PARTITION BY start_hour) AS share_of_hour,
    row_number() OVER (PARTITION BY pickup_community_area ORDER BY trips DESC, start_hour) = 1 AS is_peak_hour
FROM ${priced_trips} LEFT JOIN community_areas ON community_area = pickup_community_area
WHERE pickup_community_area IS NOT NULL
GROUP BY pickup_community_area, start_hour, area_name
