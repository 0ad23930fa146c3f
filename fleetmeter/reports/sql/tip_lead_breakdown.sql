WITH factors AS (
    SELECT taxi_id, rank_by_total_tips, total_tips,
        total_tips / nullif(avg(total_tips) OVER (), 0) AS tips_vs_fleet,
        active_days / avg(active_days) OVER () AS days_factor,
        total_trips / active_days / (sum(total_trips) OVER () / sum(active_days) OVER ()) AS trips_per_day_factor,
        tips_per_trip / nullif(sum(total_tips) OVER () / sum(total_trips) OVER (), 0) AS tips_per_trip_factor
    FROM ${top_earners}
    QUALIFY rank_by_total_tips <= 100
)
SELECT *, CASE greatest(days_factor, trips_per_day_factor, tips_per_trip_factor)
    WHEN days_factor THEN 'days' WHEN trips_per_day_factor THEN 'trips_per_day' ELSE 'tips_per_trip'
END AS main_factor
FROM factors
