SELECT taxi_id, total_driver_earnings, driver_earnings_per_trip, total_trips, rank_by_total_driver_earnings,
    dense_rank() OVER (ORDER BY per_trip DESC) AS rank_by_earnings_per_trip,
    CASE (per_trip >= quantile_disc(per_trip, 0.75) OVER (), total_trips > quantile_disc(total_trips, 0.75) OVER ())
        WHEN (true, false) THEN 'efficient'
        WHEN (false, true) THEN 'volume'
        ELSE 'other'
    END AS segment
FROM (SELECT *, round(driver_earnings_per_trip, 9) AS per_trip FROM ${top_earners})
WHERE rank_by_total_driver_earnings <= 100
